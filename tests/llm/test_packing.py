import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm.bins import SwapSearch, best_fit_decreasing, bin_count_lower_bound
from panelcast.llm.packing import pack_pieces, build_sequences
from panelcast.llm.tokens import tokenize_documents
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns
from tests.sessions import with_large_plans

# Synthetic text designed to expose bugs in word-by-word tokenization.
EDGE_CASE_TEXT = (
    "It's  ΟΔΟΣ İ é ́x y z\x1c1 23\t<|endoftext|> a<|endoftext|>b !!'ll \0 𠀀\r\n"
)


def get_validated_sequence_lengths(rows, capacity):
    """Return the length of each sequence after asserting that it is contiguous and within capacity."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_token_ids_match_reference_tokenizer(spark, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    texts = {
        -1: None,
        0: "",
        1: " \n",
        2: EDGE_CASE_TEXT,
        3: "a " * 63,
        4: "a " * 64,
        5: "x \x1a",
    }
    texts |= {2**62: generate_prose(rng, 20_000)} | {
        10 + i: generate_prose(rng, rng.randint(1, 30), "el") for i in range(60)
    }
    docs_df = documents(spark, [*texts.items(), (2, EDGE_CASE_TEXT), (None, "no id")])
    packed_df = pack_pieces(
        tokenize_documents(docs_df, tokenizer_path, capacity=64), capacity=64
    )
    pieces = packed_df.collect()
    sequences = {row.sequence_id: row for row in build_sequences(packed_df).collect()}
    assert get_validated_sequence_lengths(pieces, 64) == {
        sequence_id: len(row.ids) // 4 for sequence_id, row in sequences.items()
    }

    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: row.piece):
        assert piece.start == 64 * piece.piece == len(token_ids_by_doc[piece.doc_id])
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        token_ids_by_doc[piece.doc_id] += np.frombuffer(sequence.ids, "<u4")[
            piece.offset :
        ][: piece.length].tolist()
    encode = Tokenizer.from_file(tokenizer_path).encode
    assert token_ids_by_doc == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def test_swap_search_uses_fewer_bins_than_best_fit():
    sizes = np.array([4, 4, 3, 3, 3, 3])
    assert len(set(best_fit_decreasing(sizes, 10))) == 3
    assert len(set(SwapSearch(sizes, best_fit_decreasing(sizes, 10), 10).run())) == 2


def test_swap_search_exchanges_two_items_for_one():
    sizes = np.array([60, 18, 18, 40, 40])
    bins = np.array([0, 0, 0, 1, 1])
    assert np.bincount(SwapSearch(sizes, bins, 100).run(), sizes).tolist() == [100, 76]


def test_swap_search_eliminates_most_excess_bins_on_triplets():
    rng = np.random.default_rng(0)
    first_sizes, second_sizes = rng.integers(260, 370, (2, 300))
    sizes = np.concatenate(
        [first_sizes, second_sizes, 1000 - first_sizes - second_sizes]
    )
    initial_bins = best_fit_decreasing(sizes, 1000)
    assert (
        len(set(SwapSearch(sizes, initial_bins, 1000).run())) - 300
        <= (len(set(initial_bins)) - 300) / 3
    )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
@settings(deadline=None, database=None)
def test_swap_search_never_exceeds_capacity_or_reduces_sum_of_squared_loads(sizes):
    sizes = np.array(sizes)
    for initial_bins in (best_fit_decreasing(sizes, 30), np.arange(len(sizes))):
        loads_before, loads_after = (
            np.bincount(bins, sizes)
            for bins in (initial_bins, SwapSearch(sizes, initial_bins, 30).run())
        )
        assert (
            loads_after.max() <= 30
            and (loads_after**2).sum() >= (loads_before**2).sum()
        )
        assert (
            bin_count_lower_bound(sizes, 30)
            <= np.count_nonzero(loads_after)
            <= np.count_nonzero(loads_before)
        )


def test_consolidates_underfilled_sequences_across_groups(spark):
    ids_df = with_large_plans(spark).range(3000)
    pieces_df = ids_df.selectExpr(
        "nullif(id div 2, 0) AS doc_id", "1 + id * id % 61 AS length"
    )
    rows = pack_pieces(
        with_conflicting_columns(pieces_df), capacity=128, group_size=100
    ).collect()
    assert len(rows) == 3000 and {row.group for row in rows} == {"clash"}
    assert (
        len(get_validated_sequence_lengths(rows, 128))
        <= sum(row.length for row in rows) / 128 + 3
    )


def test_handles_empty_input_and_raises_on_invalid_piece_lengths(table):
    assert pack_pieces(table("doc_id long, length long")).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(table("doc_id long, length long", (1, 2049), (2, None), (3, 5)))
