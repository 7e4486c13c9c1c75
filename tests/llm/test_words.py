import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.arrays import pack_binary, row_sums, unpack_binary
from panelcast.llm.words import Words, slice_batches

TEXTS_STRATEGY = st.lists(
    st.none() | st.text(" \t\n\r\v\f\0\x1c\xa0abé𠀀#", max_size=40),
    min_size=1,
    max_size=6,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_tokenization_matches_bytes_split(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    words_per_text = [(text or "").encode().split() for text in texts]
    expected_words = [word for text_words in words_per_text for word in text_words]
    assert [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ] == expected_words
    assert words.counts.tolist() == list(map(len, words_per_text))
    assert words.lengths().tolist() == [len(word.decode()) for word in expected_words]
    assert words.count_bytes(b"#a").tolist() == [
        sum(map((text or "").count, "#a")) for text in texts
    ]
    expected_hashes = [
        int(Words(pa.array([word])).hashes()[0]) for word in expected_words
    ]
    assert words.hashes().tolist() == expected_hashes and len(
        set(expected_hashes)
    ) == len(set(expected_words))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)] + [
        "x" * length for length in range(1, 42)
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


def test_slice_batches_limits_size_and_preserves_rows():
    texts = ["a" * 30, None, "", "b" * 500, "c" * 60, "d" * 60]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=100)
    ]
    assert sum(batches, []) == texts
    assert all(sum(len(text or "") for text in batch[:-1]) <= 100 for batch in batches)


def test_pack_binary_round_trips_and_empty_rows_sum_to_zero():
    values, offsets = unpack_binary(
        pack_binary(np.arange(5), np.array([0, 1, 1, 4, 5, 5]))[1:], np.int64
    )
    assert row_sums(values, offsets).tolist() == [0, 6, 4, 0]
