import random

import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, apply_random_edits, generate_prose

RNG = random.Random(0)
PASSAGE = generate_prose(RNG, 60)
QUESTION = generate_prose(RNG, 15)
CLEAN_DOCS = {
    doc_id: generate_prose(RNG, RNG.randint(150, 300), ["ka", "el"][doc_id % 2])
    for doc_id in range(80)
}
CLEAN_DOCS |= {
    80: f"{generate_prose(RNG, 99)} {PASSAGE}",
    82: generate_prose(RNG, 20_000),
}
# Documents that each stage is expected to drop, keyed by stage name.
BAD_DOCS_BY_STAGE = {
    "language_id": {
        100: generate_prose(RNG, 200, "xq"),
        102: None,
        104: "",
        106: "12 34",
    },
    "near_dedup": {110: CLEAN_DOCS[0], 112: apply_random_edits(RNG, CLEAN_DOCS[2], 1)},
    "substring_dedup": {120: PASSAGE},
    "decontamination": {
        130: f"{generate_prose(RNG, 99)} {QUESTION.upper()} {generate_prose(RNG, 99)}"
    },
}
UNIQUE_PASSAGE = generate_prose(RNG, 120)


@pytest.fixture
def folder(table, tmp_path):
    table("item_id long, text string", (1, QUESTION), (2, None)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_exactly_the_expected_documents(spark, folder):
    texts = {
        doc_id: text
        for doc_group in [CLEAN_DOCS, *BAD_DOCS_BY_STAGE.values()]
        for doc_id, text in doc_group.items()
    }
    texts[140] = f"{PASSAGE} {UNIQUE_PASSAGE}"
    rows = [
        (
            doc_id,
            text,
            ["ka", "el"][doc_id % 2] if doc_id in CLEAN_DOCS else None,
            f"s{doc_id}",
        )
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, CLEAN_DOCS[4], "ka")])
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for stage_name, stage in filter_stages:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{stage_name}")
        docs_df = spark.read.parquet(f"{folder}/{stage_name}")
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in BAD_DOCS_BY_STAGE[stage_name]
        }
        texts |= {140: f" {UNIQUE_PASSAGE}"} if stage_name == "substring_dedup" else {}
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert_rows_equal(
            docs_df.select("doc_id", "text", "source"),
            [(doc_id, text, f"s{doc_id}") for doc_id, text in texts.items()],
        )
    assert docs_df.filter("n_chars <=> length(text)").count() == len(texts)

    pieces = packing_stage(spark, docs_df, folder).collect()
    assert {piece.doc_id for piece in pieces} == texts.keys()
    assert all(
        len(piece.ids) == 4 * piece.length <= 4 * (2048 - piece.offset)
        for piece in pieces
    )


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, {}).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
