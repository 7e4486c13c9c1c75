"""Jobs that run each corpus operator on a directory of Parquet tables, using the production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    regexp_replace,
    sha2,
    sort_array,
    trim,
)

from panelcast.llm import (
    chat,
    decontamination,
    html_extraction,
    language_id,
    near_dedup,
    packing,
    quality_classifier,
    repetition,
    substring_dedup,
    tokens,
    warc,
)
from panelcast.llm.tables import ScratchWorkspace
from panelcast.llm.words import WHITESPACE_PATTERN

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and checksum their token ids. The default tokenizer is in ``$TOKENIZER_DIR``."""
    pieces = tokens.tokenize_documents(
        docs,
        tokenizer_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE),
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document piece a position in the 2048-token training sequences."""
    pieces = tokenize_with_checksums(
        read_table(spark, input_dir, "documents"), tokenizer_file
    )
    return packing.pack_pieces(pieces.drop("ids"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(read_table(spark, input_dir, "pages"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, and flag good-quality, non-toxic documents as ``kept``."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    scores = quality_classifier.classify_documents(docs, labels, ["quality", "toxic"])
    predictions = scores.withColumns(
        {"good": col("quality_score") >= 0.5, "toxic": col("toxic_score") > 0.5}
    )
    return predictions.withColumn("kept", col("good") & ~col("toxic"))


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's overlap with 10-word benchmark windows, with a digest of the matched item ids."""
    report = decontamination.measure_contamination(
        *(read_table(spark, input_dir, name) for name in ("documents", "benchmark"))
    )
    digest = sha2(
        array_join(sort_array(col("items").cast("array<string>")), ","), 256
    ).alias("items_sha256")
    item_count, near_item_count = (
        F.size(name).cast("long").alias(f"n_{name}") for name in ("items", "near_items")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        item_count,
        digest,
        "contaminated",
        near_item_count,
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and report each document's removed word count and remaining text hash."""
    deduped = substring_dedup.remove_repeated_spans(
        read_table(spark, input_dir, "documents")
    )
    digest = sha2(
        trim(regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")),
        256,
    )
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def repetition_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute repetition metrics and filter flags for each document.

    A document always fails if it has fewer than 10 words or more than 20% of its words are in repeated 5-grams.
    """
    metrics = repetition.measure_repetition(read_table(spark, input_dir, "documents"))
    metrics = metrics.withColumnRenamed("dup_5gram_words", "n_repeat_words")
    failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        (col("kept") & ~failed).alias("kept"),
        *(
            "dup_line_chars",
            *(f"dup_{size}gram_chars" for size in repetition.NGRAM_LIMITS),
        ),
    )


def training_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render the longest version of each logged conversation in ChatML."""
    return chat.format_conversations(read_table(spark, input_dir, "conversations"))


def duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_dedup.find_near_duplicate_classes(
        read_table(spark, input_dir, "documents")
    )


def archived_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata.

    ``archive_dir`` must be a new directory and defaults to a path in the scratch workspace.
    """
    archive_dir = archive_dir or ScratchWorkspace(spark).new_path("archives")
    warc.write_archives(read_table(spark, input_dir, "pages"), archive_dir)
    captures = warc.read_archives(spark, archive_dir, payloads=False)
    return captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A fixed 25% of documents is held out from training to measure accuracy."""
    docs = read_table(spark, input_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
