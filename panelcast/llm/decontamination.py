"""Find benchmark passages in training documents with a positional inverted index, using only Spark SQL.

The index is partitioned by document, like a search engine's segments: each file holds all postings for its own
documents, clustered by term. Building it therefore needs no shuffle, and frequent terms cause no task skew.
Each benchmark window is looked up by its rarest term first. That posting list yields candidate start positions, the
second rarest prunes nearly all of them, and the remaining lists are read only for the few documents left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    char_length,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from panelcast.llm.tables import ScratchWorkspace, deduplicate_by_id
from panelcast.operators.joins import join_skewed, bloom_prefilter

# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Positions per block. Joining posting lists by block avoids a quadratic join when a term dominates a document.
BLOCK_WORDS = 32


def build_index(docs: DataFrame) -> DataFrame:
    """Build and materialize one posting (``term``, ``doc_id``, ``position``) per word, lowercasing ASCII letters.

    Documents are deduplicated on ``doc_id`` with ``deduplicate_by_id``. A null text produces no postings.
    """
    return _build_postings(
        deduplicate_by_id(docs, "doc_id", "text"), ScratchWorkspace(docs.sparkSession)
    )


def find_matches(
    index: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Return every benchmark window match as ``doc_id``, ``item_id``, ``start``, ``length`` and ``exact``.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. In an exact match, the
    document has exactly these words beginning at ``start``. In a proximity match, each word is within ``slop``
    positions of its expected position relative to the window's rarest word, allowing for insertions and reordering.
    An item without words matches nothing, and rows with the same ``item_id`` are treated as one item.
    """
    if not 1 <= window_words <= 64 or slop < 0:
        raise ValueError("A window has from 1 to 64 words, and slop is not negative")
    scratch = ScratchWorkspace(index.sparkSession)
    windows = scratch.save(_build_benchmark_windows(benchmark, window_words), "windows")
    probes = scratch.save(_rank_probe_terms(windows, index, scratch), "probes")
    num_probes = probes.count()

    def filter_candidates(
        candidates: DataFrame, pass_probes: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Keep candidates for which all of the phrase's terms in ``pass_probes`` have a posting within ``slop``."""
        pass_probes = pass_probes.withColumn(
            "needed", count("*").over(Window.partitionBy("phrase"))
        )
        required_terms = scratch.look_up(
            candidates,
            pass_probes.select("phrase", "term", "offset", "needed"),
            ["phrase"],
            size=num_probes,
        )
        expected_pos = col("start") + col("offset")
        required_terms = required_terms.withColumn(
            "block",
            explode(
                sequence(
                    _block_index(expected_pos - slop), _block_index(expected_pos + slop)
                )
            ),
        )
        term_postings = scratch.look_up(
            postings,
            pass_probes.select("term").distinct(),
            ["term"],
            "left_semi",
            num_probes,
        )
        hits = required_terms.join(
            term_postings.withColumn("block", _block_index(col("position"))),
            ["doc_id", "term", "block"],
        )
        distance = F.abs(col("position") - expected_pos)
        offset_bit = expr("shiftleft(1L, offset)")
        near_count = bit_count(bit_or(offset_bit))
        exact_count = bit_count(bit_or(when(distance == 0, offset_bit).otherwise(0)))
        grouped_hits = hits.filter(distance <= slop).groupBy(
            *candidates.columns, "needed"
        )
        matched = grouped_hits.agg(
            near_count.alias("near"), exact_count.alias("in_place")
        ).filter("near = needed")
        return matched.withColumn("exact", expr("exact AND in_place = needed")).select(
            *candidates.columns
        )

    # A phrase that is too short for a pass reuses its last-ranked term, so every candidate goes through both passes.
    rarest = probes.filter("rank = 1")
    second_rarest = probes.filter("rank = least(length, 2)")
    remaining_probes = probes.filter("rank >= least(length, 3)")
    candidates = scratch.look_up(index, rarest, ["term"], size=num_probes)
    candidates = candidates.selectExpr(
        "doc_id", "phrase", "position - offset AS start", "true AS exact"
    )
    candidates = scratch.save(
        filter_candidates(candidates, second_rarest, index), "places"
    )
    matches = filter_candidates(
        candidates, remaining_probes, bloom_prefilter(index, candidates, ["doc_id"])
    )
    phrase_items = windows.select("phrase", "item_id", size("terms").alias("length"))
    matches = scratch.look_up(matches, phrase_items, ["phrase"]).select(
        "doc_id", "item_id", "start", "length", "exact"
    )
    return scratch.save(matches, "matches")


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Return one row per document with ``n_words``, ``n_hit`` (words in exact matches) and a ``contaminated`` flag.

    ``items`` holds the sorted ids of items with an exact match. ``near_items`` holds those with only proximity
    matches, which do not count as contamination. An item with a null id contributes to ``n_hit`` but is not listed.
    A null or empty text has no words, and an empty benchmark matches nothing. Documents are deduplicated on
    ``doc_id`` with ``deduplicate_by_id``. Other columns are ignored.
    """
    scratch = ScratchWorkspace(docs.sparkSession)
    docs = deduplicate_by_id(docs, "doc_id", "text")
    index = _build_postings(docs, scratch)
    matches = find_matches(index, benchmark, window_words, slop)
    word_counts = scratch.save(
        index.groupBy("doc_id").agg(count("*").alias("n_words")), "lengths"
    )
    scratch.discard("index")

    hit_positions = matches.filter("exact").selectExpr(
        "doc_id", "explode(sequence(start, start + length - 1)) AS position"
    )
    hit_counts = hit_positions.groupBy("doc_id").agg(
        count_distinct("position").alias("n_hit")
    )
    item_matches = matches.groupBy("doc_id", "item_id").agg(
        bool_or("exact").alias("exact")
    )
    doc_stats = (
        docs.select("doc_id")
        .join(word_counts, "doc_id", "left")
        .join(hit_counts, "doc_id", "left")
        .fillna(0)
    )
    items, near_items = (
        sort_array(collect_list(when(col("exact") == exact, col("item_id"))))
        for exact in (True, False)
    )
    report = doc_stats.join(item_matches, "doc_id", "left").groupBy(*doc_stats.columns)
    report = report.agg(items.alias("items"), near_items.alias("near_items"))
    return report.withColumn("contaminated", col("n_hit") > 0)


def _extract_words() -> Column:
    return regexp_extract_all("text", lit(WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII words use ``lower``, which is faster than ``translate``."""
    ascii_lowercased = translate(
        word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(word) == char_length(word), lower(word)).otherwise(
        ascii_lowercased
    )


def _block_index(position: Column) -> Column:
    return floor(position / BLOCK_WORDS)


def _build_postings(docs: DataFrame, scratch: ScratchWorkspace) -> DataFrame:
    words = docs.select(
        "doc_id", posexplode(_extract_words()).alias("position", "word")
    )
    postings = words.select(
        _normalize_term(col("word")).alias("term"), "doc_id", "position"
    )
    # Sorting by hash clusters each term's postings just as sorting by term would, but allows a radix sort.
    return scratch.save(postings.sortWithinPartitions(F.hash("term")), "index")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``terms``. Identical windows share a ``phrase`` id across items."""
    items = benchmark.select(
        "item_id", transform(_extract_words(), _normalize_term).alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    terms = explode(
        transform(starts, lambda start: F.slice("words", start, window_words))
    ).alias("terms")
    phrases = (
        items.select("item_id", terms)
        .groupBy("terms")
        .agg(collect_set(struct("item_id")).alias("owners"))
    )
    return phrases.withColumn("phrase", monotonically_increasing_id()).select(
        "phrase", "terms", inline("owners")
    )


def _rank_probe_terms(
    windows: DataFrame, index: DataFrame, scratch: ScratchWorkspace
) -> DataFrame:
    """Return each phrase's terms with their ``offset``, ranked rarest first. Drop phrases with an unindexed term."""
    phrases = windows.select("phrase", "terms").distinct()
    probes = phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    terms = windows.select(explode("terms").alias("term")).distinct()
    frequencies = (
        scratch.look_up(index, terms, ["term"], "left_semi").groupBy("term").count()
    )
    ranked = join_skewed(probes, frequencies, ["term"]).withColumns(
        {
            "rank": row_number().over(
                Window.partitionBy("phrase").orderBy("count", "offset")
            ),
            "known": count("*").over(Window.partitionBy("phrase")),
        }
    )
    return ranked.filter("known = length").select(
        "phrase", "length", "offset", "term", "rank"
    )
