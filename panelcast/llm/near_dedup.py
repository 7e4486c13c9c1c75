"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

Exact duplicates are merged first. The remaining texts are sketched and banded, and texts connected through LSH
buckets form a candidate cluster. Edges within a cluster are verified by exact weighted Jaccard similarity, in
bounded-size tasks that return a spanning forest instead of all pairs. A cluster too large for one task is partitioned,
and its most representative text (the hub) is replicated to every partition. This resolves all near duplicates of the
hub in linear time. Only texts not connected to the hub are then compared across partitions, where they share a bucket.

Texts generated from the same template share many buckets without being near duplicates. They are pruned before
becoming candidates: the weight of the shingles unique to a text (``private``) bounds its similarity to any other text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from panelcast.llm.arrays import row_sums, unpack_binary
from panelcast.llm.shingle_weights import CountedShingles, map_counted_shingles
from panelcast.llm.tables import ScratchWorkspace, deduplicate_by_id
from panelcast.llm.tasks import broadcast, bind_group_function
from panelcast.llm.weighted_minhash import WeightedSampler, WeightedSets
from panelcast.operators.components import connected_components
from panelcast.operators.joins import join_skewed

VECTORS_SCHEMA = (
    "doc_id long, cost long, rarity double, private double, leeway double, bands array<long>, shingles binary, "
    "weights binary"
)
# Fixed cost added to each text's shingle count when sizing tasks. Limits the texts per task even if they are short.
TEXT_COST = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default bands miss 1 in 2,000 pairs at the threshold, and fewer above it.

    A shingle's weight is its term frequency times ``(1 + ln(num_texts / doc_freq)) ** idf_power``, with exact
    duplicates counted once. A large group of near duplicates lowers the IDF of its shared shingles, which would let
    each member's few edits outweigh them; the default ``idf_power`` dampens this effect.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 32
    samples_per_band: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold is above 0 and at most 1")


def find_near_duplicate_classes(
    docs_df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    task_shingles: int = 400_000,
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (the minimum id in its class) and ``kept`` (true for that id).

    A class is a connected component of exact or near duplicates. Matching ignores case and the type of whitespace,
    and a text shorter than a shingle is treated as one shingle. Texts without words match only exact duplicates, and
    null is treated as empty. Rows are deduplicated on ``doc_id`` by ``deduplicate_by_id``. Other columns are ignored.
    ``task_shingles`` limits the size of each comparison task and does not affect the result.
    """
    scratch = ScratchWorkspace(docs_df.sparkSession)
    docs_df = deduplicate_by_id(docs_df, "doc_id", "text").fillna({"text": ""})
    digests_df = docs_df.select(
        "doc_id",
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("bytes"),
    )
    digests_df = scratch.save(digests_df, "digests")
    min_ids_df = scratch.save(
        digests_df.groupBy("digest", "bytes").agg(F.min("doc_id").alias("node")),
        "firsts",
    )
    num_texts, total_bytes = min_ids_df.agg(
        count("*"), coalesce(F.sum("bytes"), lit(0))
    ).first()

    texts_df = docs_df.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    sampler = broadcast(
        docs_df.sparkSession,
        WeightedSampler(similarity.bands * similarity.samples_per_band),
    )
    sketch_fn = partial(_sketch_block, sampler, similarity, num_texts)
    vectors_df = map_counted_shingles(
        texts_df,
        num_texts,
        total_bytes,
        similarity.shingle_words,
        sketch_fn,
        VECTORS_SCHEMA,
        scratch,
    )
    parents_df = _find_verified_components(
        vectors_df, similarity.threshold, task_shingles, scratch
    )
    scratch.discard("vectors", "cells")

    classes_df = min_ids_df.join(parents_df, "node", "left").select(
        "digest", coalesce("parent", "node").alias("class_id")
    )
    return join_skewed(digests_df, classes_df, ["digest"]).selectExpr(
        "doc_id", "class_id", "doc_id = class_id AS kept"
    )


def _find_verified_components(
    vectors_df: DataFrame,
    threshold: float,
    task_shingles: int,
    scratch: ScratchWorkspace,
) -> DataFrame:
    """Map each text's id (``node``) to the minimum id in its class (``parent``). Root nodes may be omitted."""
    # Split the work evenly across tasks, but clamp the size: smaller partitions need more cross-partition comparisons.
    cost_per_task = (vectors_df.agg(F.sum("cost")).first()[0] or 0) / scratch.tasks
    partition_cost = min(max(cost_per_task, task_shingles / 10), task_shingles)

    def verify_candidates(tasks_df: DataFrame, name: str) -> DataFrame:
        grouped = tasks_df.join(
            vectors_df.select("doc_id", "bands", "shingles", "weights"), "doc_id"
        ).groupBy("task")
        return scratch.save(
            grouped.applyInArrow(
                bind_group_function(_link_near_duplicates, threshold),
                "node long, parent long, hub long",
            ),
            name,
        )

    def count_partitions(df: DataFrame, keys: list[str], *extra_aggs) -> DataFrame:
        num_partitions = least(ceil(F.sum("cost") / partition_cost), count("*"))
        return df.groupBy(*keys).agg(num_partitions.alias("parts"), *extra_aggs)

    members_df = _find_candidate_clusters(vectors_df, scratch)
    clusters_df = count_partitions(
        members_df,
        ["cluster"],
        min_by("doc_id", struct("rarity", "doc_id")).alias("hub"),
    )
    members_df = scratch.save(
        join_skewed(members_df, clusters_df, ["cluster"]), "members"
    )
    partition_id = pmod(xxhash64("doc_id"), col("parts"))
    target_partitions = when(
        col("doc_id") == col("hub"), expr("sequence(0, parts - 1)")
    ).otherwise(array(partition_id))
    partitioned_df = members_df.withColumn("part", explode(target_partitions))
    edges_df = verify_candidates(
        partitioned_df.select(
            "doc_id", "hub", xxhash64("cluster", "part").alias("task")
        ),
        "links",
    )
    if members_df.filter("parts > 1").isEmpty():
        return edges_df.select("node", "parent")

    member_edges_df = members_df.drop("hub").join(
        edges_df, col("doc_id") == col("node")
    )
    resolved_df = member_edges_df.filter("parts = 1")
    split_df = member_edges_df.filter("parts > 1")
    assignments_df = split_df.select(
        "doc_id", "cluster", "cost", col("hub").isNull().alias("apart")
    ).distinct()
    assignments_df = join_skewed(
        assignments_df,
        count_partitions(assignments_df, ["cluster", "apart"]),
        ["cluster", "apart"],
    )
    assignments_df = assignments_df.select(
        "doc_id", "apart", xxhash64("cluster", "apart", partition_id).alias("part")
    )
    cross_edges_df = verify_candidates(
        _build_comparison_tasks(
            assignments_df.join(vectors_df.select("doc_id", "bands"), "doc_id"), scratch
        ),
        "more-links",
    )
    merged_df = connected_components(
        split_df.select("node", "parent").union(
            cross_edges_df.select("node", "parent")
        ),
        scratch,
    )
    return resolved_df.select("node", "parent").union(merged_df)


def _find_candidate_clusters(
    vectors_df: DataFrame, scratch: ScratchWorkspace
) -> DataFrame:
    """Return texts that could have a match in some LSH bucket, with their ``cluster``. Each bucket forms a star graph.

    A text is pruned from a bucket if the bucket's minimum ``private`` weight exceeds the text's ``leeway``.
    """
    entries_df = vectors_df.select(
        "doc_id", "private", "leeway", explode("bands").alias("bucket")
    )
    centre = F.min("doc_id").alias("centre")
    min_private = F.min("private").alias("least_private")
    centres_df = (
        entries_df.groupBy("bucket")
        .agg(centre, min_private, count("*").alias("texts"))
        .filter("texts > 1")
    )
    edges_df = (
        join_skewed(entries_df, centres_df, ["bucket"])
        .filter("least_private <= leeway")
        .select("doc_id", "centre")
    )
    components_df = connected_components(edges_df, scratch).toDF("doc_id", "cluster")
    clustered_df = components_df.union(
        components_df.select("cluster").distinct().select("cluster", "cluster")
    )
    return clustered_df.join(vectors_df.select("doc_id", "cost", "rarity"), "doc_id")


def _build_comparison_tasks(
    assignments_df: DataFrame, scratch: ScratchWorkspace
) -> DataFrame:
    """Build one ``task`` per pair of partitions, containing their texts that share an LSH bucket.

    Pairs are skipped if both partitions are already connected to the hub.
    """
    entries_df = assignments_df.select(
        "doc_id", "apart", "part", explode("bands").alias("bucket")
    )
    buckets_df = scratch.save(
        entries_df.groupBy("bucket", "part", "apart").agg(
            collect_list("doc_id").alias("ids")
        ),
        "cells",
    )
    unmatched_df = buckets_df.filter("apart").selectExpr(
        "bucket", "part AS stray_part", "ids AS stray_ids"
    )
    pairs_df = join_skewed(buckets_df, unmatched_df, ["bucket"])
    pairs_df = pairs_df.filter(
        "NOT apart OR part < stray_part OR part = stray_part AND size(ids) > 1"
    )
    ids = array_distinct(flatten(collect_list(concat("ids", "stray_ids")))).alias("ids")
    tasks_df = pairs_df.groupBy(xxhash64("part", "stray_part").alias("task")).agg(ids)
    return tasks_df.select(
        explode("ids").alias("doc_id"), lit(None).cast("long").alias("hub"), "task"
    )


def _sketch_block(
    sampler: Broadcast, similarity: SimilarityConfig, texts: int, block: CountedShingles
) -> pa.Table:
    """Compute weighted shingle sets and LSH band hashes for a block of texts.

    The similarity of texts A and B is at most ``shared / (total + private)``, where ``shared`` is the weight of A's
    shingles that occur in other texts, ``total`` is A's total weight, and ``private`` is the weight unique to B.
    A's ``leeway`` is the maximum ``private`` weight at which this bound still meets the threshold. Texts with negative
    leeway (most of a corpus) cannot have a match and are not sketched.
    """
    idf = (
        1 + np.log(np.float32(texts) / block.holders.astype(np.float32))
    ) ** np.float32(similarity.idf_power)
    total_weights = row_sums(idf, block.offsets)
    shared_weights = row_sums(idf * (block.holders > 1), block.offsets)
    max_private_weights = (
        shared_weights / (similarity.threshold * (1 - 1e-6)) - total_weights
    )
    candidate_idx = np.flatnonzero((total_weights > 0) & (max_private_weights >= 0))
    weighted_sets = []
    for start, end in zip(
        block.offsets[candidate_idx], block.offsets[candidate_idx + 1]
    ):
        shingles, first_idx, counts = np.unique(
            block.shingles[start:end], return_index=True, return_counts=True
        )
        weighted_sets.append(
            (shingles, idf[start + first_idx] * counts.astype(np.float32))
        )
    return pa.table(
        {
            "doc_id": block.doc_ids[candidate_idx],
            "cost": pa.array(
                [len(shingles) + TEXT_COST for shingles, _ in weighted_sets], pa.int64()
            ),
            "rarity": total_weights[candidate_idx]
            / np.diff(block.offsets)[candidate_idx],
            "private": (total_weights - shared_weights)[candidate_idx],
            "leeway": max_private_weights[candidate_idx],
            "bands": pa.array(
                [
                    sampler.value.bands(*pair, similarity.bands)
                    for pair in weighted_sets
                ],
                pa.list_(pa.int64()),
            ),
            "shingles": pa.array(
                [shingles.tobytes() for shingles, _ in weighted_sets], pa.binary()
            ),
            "weights": pa.array(
                [weights.tobytes() for _, weights in weighted_sets], pa.binary()
            ),
        }
    )


def _link_near_duplicates(threshold: float, task: pa.Table) -> pa.Table:
    """Map each text to its component's minimum id within this task. ``hub`` is null unless the component contains it."""
    task = task.sort_by("doc_id")
    ids = task["doc_id"].to_numpy()
    hub_id = task["hub"][0].as_py()
    (shingles, offsets), (weights, _) = unpack_binary(
        task["shingles"], np.uint64
    ), unpack_binary(task["weights"], np.float32)
    bands = task["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    parents = ids[WeightedSets(shingles, weights, offsets, bands).groups(threshold)]
    is_disconnected = (parents[:, None] != parents[ids == hub_id]).all(axis=1)
    return pa.table(
        {
            "node": ids,
            "parent": parents,
            "hub": pa.array(np.full(len(ids), hub_id or 0), mask=is_disconnected),
        }
    )
