"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages but the last return ``DOCUMENT_COLUMNS`` and
ignore any other columns. Edge cases follow the underlying operators: rows with a null ``doc_id`` are dropped, rows
are deduplicated by ``doc_id``, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from panelcast.llm import (
    decontamination,
    jobs,
    language_id,
    near_dedup,
    packing,
    substring_dedup,
)
from panelcast.llm.tables import ScratchWorkspace, deduplicate_by_id

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from ``lang`` or that contain no letters."""
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    return docs.filter(
        ~language_id.train_language_model(docs).verdict(spark, "text").rejected
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    return _exclude_documents(
        docs, near_dedup.find_near_duplicate_classes(docs).filter("NOT kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and recompute ``n_chars``. Documents that lose all their words are dropped."""
    deduplicated = substring_dedup.remove_repeated_spans(docs, carry=["lang", "source"])
    retained = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return retained.withColumn("n_chars", char_length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with an item in the ``benchmark`` table under ``sf_dir``."""
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    report = decontamination.measure_contamination(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(docs, report.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a sequence of at most 2048 tokens."""
    return packing.pack_pieces(jobs.tokenize_with_checksums(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table under ``sf_dir``, materializing each stage's output as Parquet."""
    scratch = ScratchWorkspace(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), name)
        scratch.discard(*(previous_name for previous_name, _ in STAGES[:stage_index]))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    scratch = ScratchWorkspace(docs.sparkSession)
    return scratch.look_up(
        docs,
        scratch.save(excluded_docs.select("doc_id"), "dropped"),
        ["doc_id"],
        "left_anti",
    )
