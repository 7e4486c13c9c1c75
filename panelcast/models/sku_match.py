"""Propose packs for product spellings that are missing from the SKU list.

Unlisted spellings are matched to listed ones under several views, each with its own match key: all normalized
fields, all fields with a manufacturer prefix, and each field omitted in turn. Listed spellings vote for their pack
within each view's key, so matching takes an aggregation and an equi-join rather than pairwise comparisons. Each
view's reliability is estimated from the SKU list itself.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    left,
    length,
    lit,
    pandas_udf,
    struct,
    when,
)

from panelcast.columns import SKU_DESCRIPTION_COLUMNS
from panelcast.functions.numeric import sum_or_zero
from panelcast.operators.products import NO_BRAND
from panelcast.workspace import Workspace, run_concurrently

MANUFACTURER_COLUMN = "mnf_desc"
VIEWS = {
    "all_fields": SKU_DESCRIPTION_COLUMNS,
    **{
        f"without_{omitted}": [c for c in SKU_DESCRIPTION_COLUMNS if c != omitted]
        for omitted in SKU_DESCRIPTION_COLUMNS
    },
}
MANUFACTURER_PREFIX_VIEW = "short_maker"
# Views in which no field conflicts with the listed spelling. They take priority over the others, in this order.
CONSISTENT_VIEWS = ["all_fields", MANUFACTURER_PREFIX_VIEW]


def propose_packs(
    unlisted: DataFrame,
    spellings: DataFrame,
    workspace: Workspace,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``proposed_pack_id`` and ``score`` to distinct spellings, or nulls where no match qualifies.

    The score is the view's estimated reliability times the pack's vote share. A pack whose spelling conflicts
    on one field is proposed only if it scores at least ``min_score``.
    """
    queries, examples = run_concurrently(
        workspace.spark,
        lambda: workspace.save(
            _normalize_fields(unlisted.select(*SKU_DESCRIPTION_COLUMNS)), "unlisted"
        ),
        lambda: workspace.save(
            _normalize_fields(spellings.dropna(subset="pack_id")).select(
                "clean", "pack_id"
            ),
            "examples",
        ),
    )
    votes = workspace.save(
        _count_votes(
            _explode_view_keys(examples).unionByName(
                _with_manufacturer_prefixes(examples, queries)
            )
        ),
        "votes",
    )

    prefix_queries = queries.where(length(f"clean.{MANUFACTURER_COLUMN}") > 0)
    prefix_queries = prefix_queries.withColumns(
        {
            "view": lit(MANUFACTURER_PREFIX_VIEW),
            "key": _match_key(SKU_DESCRIPTION_COLUMNS),
        }
    )
    matches = (
        _explode_view_keys(queries)
        .unionByName(prefix_queries)
        .join(votes, ["key", "view"], "left")
    )
    # A prefix is weaker evidence than a full name, so use the reliability of the view that omits the manufacturer.
    scoring_view = when(
        col("view") == MANUFACTURER_PREFIX_VIEW, f"without_{MANUFACTURER_COLUMN}"
    ).otherwise(col("view"))
    scored = matches.join(
        broadcast(estimate_view_reliability(votes)),
        scoring_view == col("judged_view"),
        "left",
    )

    priority = array_position(lit(CONSISTENT_VIEWS[::-1]), col("view"))
    score = (
        when(priority > 0, col("uniqueness")).otherwise(col("precision"))
        * col("top_votes")
        / col("votes")
    )
    proposal = struct(
        priority, score.alias("score"), col("pack_id").alias("proposed_pack_id")
    )
    best_match = F.max(
        when(score >= when(priority > 0, 0.0).otherwise(min_score), proposal)
    )
    return (
        scored.groupBy(*SKU_DESCRIPTION_COLUMNS)
        .agg(best_match.alias("best"))
        .select(*SKU_DESCRIPTION_COLUMNS, "best.proposed_pack_id", "best.score")
    )


def estimate_view_reliability(votes: DataFrame) -> DataFrame:
    """Estimate two Laplace-smoothed reliability rates per view.

    ``uniqueness`` is how often a listed spelling's key maps to exactly one pack; it scores matches with no
    conflicting field. ``precision`` is how often the other spellings with the same key, when unanimous, predict
    that spelling's pack (leave-one-out); it scores matches with a conflicting field.
    """
    pack_count = col("packs")
    top_votes = col("top_votes")
    hits = sum_or_zero(top_votes, where=(pack_count == 1) & (top_votes > 1))
    misses = sum_or_zero("lone_packs", where=pack_count == 2)
    return votes.groupBy(col("view").alias("judged_view")).agg(
        (
            (sum_or_zero(top_votes, where=pack_count == 1) + 1) / (F.sum("votes") + 2)
        ).alias("uniqueness"),
        ((hits + 1) / (hits + misses + 2)).alias("precision"),
    )


def _normalize_fields(df: DataFrame) -> DataFrame:
    """Add a ``clean`` struct of NFKC-normalized, whitespace-free, case-folded fields. Spark has no built-in NFKC."""

    @pandas_udf(", ".join(f"{name} string" for name in SKU_DESCRIPTION_COLUMNS))
    def normalize(fields: pd.DataFrame) -> pd.DataFrame:
        string_fields = fields.astype("string")
        return string_fields.apply(
            lambda column: column.str.normalize("NFKC")
            .str.replace(r"\s+", "", regex=True)
            .str.casefold()
        )

    input_columns = [
        coalesce(name, lit(NO_BRAND)).alias(name) if name == "prd_desc" else name
        for name in SKU_DESCRIPTION_COLUMNS
    ]
    return df.withColumn("clean", normalize(struct(*input_columns)))


def _match_key(fields: list[str]) -> Column:
    return array(*[f"clean.{name}" for name in fields])


def _explode_view_keys(df: DataFrame) -> DataFrame:
    keys = [
        struct(lit(view).alias("view"), _match_key(fields).alias("key"))
        for view, fields in VIEWS.items()
    ]
    return df.select("*", inline(array(*keys)))


def _with_manufacturer_prefixes(examples: DataFrame, queries: DataFrame) -> DataFrame:
    """Truncate each example's manufacturer to every length found in queries that match on the other fields."""
    manufacturer = col(f"clean.{MANUFACTURER_COLUMN}")
    join_key = _match_key(VIEWS[f"without_{MANUFACTURER_COLUMN}"]).alias("others")
    prefix_lengths = queries.select(
        join_key, length(manufacturer).alias("length")
    ).distinct()
    truncated = examples.select("*", join_key).join(prefix_lengths, "others")
    truncated = truncated.withColumn(
        "clean",
        col("clean").withField(MANUFACTURER_COLUMN, left(manufacturer, "length")),
    )
    return truncated.select(
        *examples.columns,
        lit(MANUFACTURER_PREFIX_VIEW).alias("view"),
        _match_key(SKU_DESCRIPTION_COLUMNS).alias("key"),
    )


def _count_votes(keyed_examples: DataFrame) -> DataFrame:
    pack_votes = keyed_examples.groupBy("key", "view", "pack_id").count()
    return pack_votes.groupBy("key", "view").agg(
        F.max(struct("count", "pack_id"))["pack_id"].alias("pack_id"),
        F.max("count").alias("top_votes"),
        F.sum("count").alias("votes"),
        count("*").alias("packs"),
        count_if(col("count") == 1).alias("lone_packs"),
    )
