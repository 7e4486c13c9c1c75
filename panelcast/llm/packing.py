"""Bin packing of token pieces into as few training sequences as possible.

Pieces are hash-partitioned into bounded-size groups, and each group is packed in one task using best-fit decreasing
and swap search. This leaves a few underfilled sequences per group. These are repeatedly pooled into fewer groups and
repacked, so unused capacity in one group is filled with pieces from the others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.llm.arrays import counts_to_offsets, row_sums, run_offsets
from panelcast.llm.bins import SwapSearch, best_fit_decreasing, bin_count_lower_bound
from panelcast.llm.tables import ScratchWorkspace
from panelcast.llm.tasks import bind_group_function
from panelcast.operators.joins import union_all

# Each group passes its least-filled sequences to the next round, up to this fraction of the target pieces per group.
POOLED_SHARE = 1 / 40
PLACEMENT_SCHEMA = "_item long, doc_id long, length long, sequence_id long, offset long, pooled boolean"


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, group_size: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Pieces in a sequence are contiguous.

    ``pieces_df`` must have ``doc_id`` and a ``length`` from 1 to ``capacity``, as produced by ``tokenize_documents``;
    any other length raises ``ValueError``. Every row is placed, including duplicates. Extra columns are preserved,
    but any existing placement is overwritten. Ties are broken by ``doc_id``. Empty input returns no rows.
    """
    scratch = ScratchWorkspace(pieces_df.sparkSession)
    pieces_df = pieces_df.drop("sequence_id", "offset", "_item")
    indexed_df = scratch.save(
        pieces_df.withColumn("_item", monotonically_increasing_id()), "pieces"
    )
    sizes_df = indexed_df.select(
        "_item", col("doc_id").cast("long"), col("length").cast("long")
    )
    is_valid = col("length").between(1, capacity)
    is_short = col("length") < capacity
    num_pieces, num_valid, num_short = sizes_df.agg(
        count("*"), count_if(is_valid), count_if(is_short)
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length from 1 to {capacity}"
        )

    placement_dfs = [
        sizes_df.filter(~is_short).withColumns(
            {"sequence_id": col("_item"), "offset": lit(0).cast("long")}
        )
    ]
    pending_df = sizes_df.filter(is_short)
    num_groups = max(1, math.ceil(num_short / group_size))
    partition_key = "doc_id"
    while num_groups:
        pack_fn = bind_group_function(
            _pack_group, capacity, POOLED_SHARE * group_size if num_groups > 1 else 0
        )
        partitioned_df = pending_df.withColumn(
            "group", pmod(xxhash64(partition_key), lit(num_groups))
        )
        packed_df = scratch.save(
            partitioned_df.groupBy("group").applyInArrow(pack_fn, PLACEMENT_SCHEMA),
            "places",
        )
        placement_dfs.append(packed_df.filter("NOT pooled"))
        pending_df = packed_df.filter("pooled")
        partition_key = "sequence_id"
        num_groups = (
            min(num_groups // 2, math.ceil(pending_df.count() / group_size))
            if num_groups > 1
            else 0
        )
    return indexed_df.join(
        union_all(placement_dfs).select("_item", "sequence_id", "offset"), "_item"
    ).drop("_item")


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``: concatenated ``ids``, plus its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(pieces)
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    offsets = col("pieces.offset").alias("offsets")
    return sequences_df.select("sequence_id", ids, doc_ids, offsets)


def _pack_group(capacity: int, most_pooled: float, group: pa.Table) -> pa.Table:
    """Pack unassigned pieces or improve an existing packing. A sequence's id is the ``_item`` of its first piece."""
    group = group.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("_item", "ascending")]
    )
    sizes = group["length"].to_numpy()
    if "sequence_id" in group.column_names:
        bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)[1]
    else:
        bins = best_fit_decreasing(sizes, capacity)
    # Even if this group cannot use fewer sequences, consolidating its free space lets later rounds eliminate some.
    bins = SwapSearch(sizes, bins, capacity).run(
        0 if most_pooled else bin_count_lower_bound(sizes, capacity)
    )

    order = np.argsort(bins, kind="stable")
    group, sizes, bin_offsets = (
        group.take(order),
        sizes[order],
        run_offsets(bins[order]),
    )
    counts = np.diff(bin_offsets)
    loads = row_sums(sizes, bin_offsets)
    token_offsets = counts_to_offsets(sizes)
    load_order = np.argsort(loads, kind="stable")
    is_pooled = np.zeros(len(loads), bool)
    is_pooled[load_order] = (
        counts_to_offsets(counts[load_order])[:-1] < most_pooled
    ) & (loads[load_order] < capacity)
    return pa.table(
        {
            **{name: group[name] for name in ("_item", "doc_id", "length")},
            "sequence_id": np.repeat(
                group["_item"].to_numpy()[bin_offsets[:-1]], counts
            ),
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[bin_offsets[:-1]], counts),
            "pooled": np.repeat(is_pooled, counts),
        }
    )
