"""Deduplicate logged conversations and render the longest version of each for training, using only Spark SQL.

Chat services log the full history with every request, so one conversation appears as a series of snapshots, each a
prefix of the next. Every prefix gets a rolling hash: the XOR of a 128-bit hash of each turn's position, role and
text. An anti-join removes conversations whose full hash matches a proper prefix of another conversation.

Turns are grouped into parts of bounded size. Turns of longer conversations are first numbered using range
partitioning, and hashes can be combined across parts, so even a conversation that makes up much of the log is never
processed in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    bit_xor,
    char_length,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from panelcast.llm.tables import ScratchWorkspace
from panelcast.operators.joins import join_skewed
from panelcast.operators.ranking import with_running_totals

HASH_COLUMNS = ("high", "low")
PREFIX_KEY = ["n_turns", *HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def escape(self, text: Column) -> Column:
        """Escape turn markers with a zero-width space, so that a role or text cannot inject a fake turn."""
        for marker in filter(None, (self.opening, self.closing)):
            text = replace(
                text, lit(marker), lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}")
            )
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation that is not a prefix of a longer one.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. Identical conversations are deduplicated to the smallest
    ``conv_id`` and counted in ``copies``. Returns ``conv_id``, ``part``, the conversation's ``n_turns`` and
    ``copies``, the rendered ``text``, and ``loss_spans``: one half-open code point range per turn of the trained
    role, covering its text and closing marker. A conversation with at most ``turns_per_part`` turns produces one
    row. Longer ones are split into multiple parts.

    Conversations are compared by role and text, regardless of turn numbers. Turns are sorted by number (nulls
    last), then role and text. Duplicate rows count once. A null text is treated as empty and a null role as the
    template's unknown role. Rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("A part has at least one turn")
    scratch = ScratchWorkspace(turns.sparkSession)
    parts = scratch.save(
        _group_turns_into_parts(turns, template.unknown_role, turns_per_part, scratch),
        "parts",
    )
    prefixes = scratch.save(_compute_prefix_hashes(parts, turns_per_part), "prefixes")
    conversations = prefixes.filter("is_whole").groupBy(*PREFIX_KEY)
    conversations = conversations.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    longest_versions = conversations.join(
        prefixes.filter("NOT is_whole").select(*PREFIX_KEY).distinct(),
        PREFIX_KEY,
        "left_anti",
    )
    deduped_parts = join_skewed(
        parts.select("conv_id", "part", "turns"), longest_versions, ["conv_id"]
    )
    return _render_parts(deduped_parts, template).select(
        "conv_id", "part", "n_turns", "copies", "text", "loss_spans"
    )


def _group_turns_into_parts(
    turns: DataFrame, unknown_role: str, turns_per_part: int, scratch: ScratchWorkspace
) -> DataFrame:
    """Return one row per conversation and ``part``, with sorted ``turns``, their ``digests`` and ``total``.

    ``total`` is the number of turns in the full conversation.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter(
        col("conv_id").isNotNull()
    )
    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    ).alias("turn")
    turns = turns.fillna({"role": unknown_role, "text": ""}).select(
        "conv_id", turn_struct
    )
    long_conv_ids = scratch.save(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count"),
        "long",
    )
    assigned_turns = turns.selectExpr(
        "*", "0 AS part", "CAST(NULL AS long) AS total_turns"
    )
    if num_long_convs := long_conv_ids.count():
        long_conv_turns = scratch.look_up(
            turns, long_conv_ids, ["conv_id"], "left_semi", num_long_convs
        ).distinct()
        numbered = with_running_totals(
            long_conv_turns.withColumn("turns", lit(1)),
            ["conv_id"],
            ["turn"],
            ["turns"],
            scratch,
        )
        numbered = numbered.withColumn(
            "part", expr(f"CAST((running_turns - 1) div {turns_per_part} AS int)")
        )
        assigned_turns = scratch.look_up(
            assigned_turns, long_conv_ids, ["conv_id"], "left_anti", num_long_convs
        ).unionByName(numbered.select(assigned_turns.columns))
    sorted_turns = sort_array(collect_set("turn")).alias("turns")
    parts = assigned_turns.groupBy("conv_id", "part", "total_turns").agg(sorted_turns)
    digests = transform(
        "turns", lambda turn: unhex(sha2(concat(sha2(turn.role, 256), turn.text), 256))
    )
    return parts.withColumns(
        {"total": coalesce("total_turns", size("turns")), "digests": digests}
    )


def _compute_prefix_hashes(parts: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute the rolling hash of the first ``n_turns`` turns for every prefix of every conversation."""
    turn_hashes = parts.select(
        "conv_id", "part", "total", posexplode("digests").alias("step", "digest")
    )
    turn_hashes = turn_hashes.withColumn(
        "n_turns", col("part").cast("long") * turns_per_part + col("step") + 1
    )
    turn_hashes = turn_hashes.withColumns(
        {name: xxhash64(lit(name), "n_turns", "digest") for name in HASH_COLUMNS}
    )

    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_hashes = turn_hashes.groupBy("conv_id", "part").agg(
        *(bit_xor(name).alias(name) for name in HASH_COLUMNS)
    )
    preceding_hashes = [
        coalesce(bit_xor(name).over(preceding_parts), lit(0)).alias(f"carried_{name}")
        for name in HASH_COLUMNS
    ]
    running_window = Window.partitionBy("conv_id", "part").orderBy("step")
    rolling_hashes = [
        bit_xor(name)
        .over(running_window)
        .bitwiseXOR(col(f"carried_{name}"))
        .alias(name)
        for name in HASH_COLUMNS
    ]
    turn_hashes = turn_hashes.join(
        part_hashes.select("conv_id", "part", *preceding_hashes), ["conv_id", "part"]
    )
    return turn_hashes.select(
        "conv_id",
        "n_turns",
        *rolling_hashes,
        (col("n_turns") == col("total")).alias("is_whole"),
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def format_turn(turn: Column) -> Column:
        return struct(
            concat(lit(template.opening), template.escape(turn.role), lit("\n")).alias(
                "head"
            ),
            concat(template.escape(turn.text), lit(template.closing)).alias("body"),
            (turn.role == template.trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.place + char_length(turn["head"])
        end = start + char_length(turn.body)
        spans = when(
            turn.trained,
            array_append(acc.spans, struct(start.alias("start"), end.alias("end"))),
        )
        return struct(
            (end + 1).alias("place"), spans.otherwise(acc.spans).alias("spans")
        )

    initial_state = expr(
        "named_struct('place', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
    )
    text = array_join(
        transform("turns", lambda turn: concat(turn["head"], turn.body, lit("\n"))), ""
    )
    formatted = parts.withColumn("turns", transform("turns", format_turn))
    return formatted.withColumns(
        {
            "text": text,
            "loss_spans": aggregate("turns", initial_state, accumulate_spans).spans,
        }
    )
