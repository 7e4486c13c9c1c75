"""Fuzzy match outlet names in the feeds to reference names within edit distance 1.

Each reference name gets one blocking key per character, built from the name without that character. A name one edit
away has the same prefix and suffix around the edit, so an equi-join on these keys finds every such pair with few false
positives, even though most names share a suffix. To reduce the cost for long names, keys are hashed in two stages:
the text outside each segment of the name is hashed once, then combined with the rest of that segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substring,
    xxhash64,
)

SEGMENT_CHARS = 32


def find_name_candidates(unmapped: DataFrame, name_map: DataFrame) -> DataFrame:
    """Find same-city reference names and codes within edit distance 1 for each distinct ``city`` and ``hospital``."""
    reference_names = (
        name_map.select("city", col("hospital").alias("candidate_name"), "pchc")
        .dropna()
        .distinct()
    )
    pairs = generate_candidate_pairs(
        unmapped.select("city", "hospital").dropna().distinct(),
        reference_names.drop("pchc").distinct(),
    )
    distance = levenshtein("hospital", "candidate_name", threshold=1)
    matches = pairs.withColumn("edit_distance", distance).filter("edit_distance >= 0")
    return matches.join(reference_names, ["city", "candidate_name"]).select(
        *pairs.columns, "pchc", "edit_distance"
    )


def generate_candidate_pairs(
    feed_names: DataFrame, reference_names: DataFrame
) -> DataFrame:
    """Return the distinct ``hospital`` and ``candidate_name`` pairs that share a ``city`` and a blocking key."""
    length = F.length("hospital")
    probes = feed_names.withColumn(
        "length", explode(sequence(greatest(length - 1, lit(0)), length + 1))
    )
    index = _with_blocking_keys(
        reference_names.withColumn("length", F.length("candidate_name")),
        col("candidate_name"),
    )
    pairs = _with_blocking_keys(probes, col("hospital")).join(
        index, ["gap_key", "city"]
    )
    return pairs.select("city", "hospital", "candidate_name").distinct()


def _with_blocking_keys(df: DataFrame, name_col: Column) -> DataFrame:
    """Emit one row per position in a ``length``-character reference name, keyed by the ``name_col`` text around it."""
    length = col("length")
    start = col("start")
    gap_index = col("gap")
    last_index = greatest(length - 1, lit(0))
    end = least(start + SEGMENT_CHARS - 1, last_index)
    segments = df.withColumn(
        "start", explode(sequence(lit(0), last_index, lit(SEGMENT_CHARS)))
    ).withColumns(
        {
            "outside": xxhash64(
                length, left(name_col, start), right(name_col, last_index - end)
            ),
            "head": substring(name_col, start + 1, SEGMENT_CHARS),
            "tail": left(right(name_col, last_index - start), end - start),
        }
    )
    blocking_key = xxhash64(
        "outside",
        gap_index,
        left("head", gap_index - start),
        right("tail", end - gap_index),
    ).alias("gap_key")
    return segments.withColumn("gap", explode(sequence(start, end))).select(
        *df.drop("length").columns, blocking_key
    )
