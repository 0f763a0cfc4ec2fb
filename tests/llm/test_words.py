"""Tests for vectorised word tokenization against a regex reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm.shingles import ShingleSets, compute_spanning_edges
from tallyfold.llm.words import (
    ALPHANUMERIC,
    CASE_SENSITIVE,
    RollingHasher,
    TokenizedTexts,
    iter_text_chunks,
)

TEXTS = st.lists(st.text("aB \t\n\x00.é語", max_size=40), min_size=1, max_size=6)


def make_words(texts, mode=CASE_SENSITIVE):
    return TokenizedTexts([text.encode() for text in texts], mode)


@given(TEXTS)
def test_tokenization_matches_regex(texts):
    for mode, pattern, normalize in (
        (CASE_SENSITIVE, rb"[^\x20\x09-\x0D]+", bytes),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes.lower),
    ):
        words = make_words(texts, mode)
        tokens = words.spell(words.firsts, words.firsts + words.counts).to_pylist()
        assert tokens == [
            re.findall(pattern, normalize(text.encode())) for text in texts
        ]


@given(TEXTS, st.integers(1, 3))
def test_rolling_hashes_match_iff_ngrams_are_equal(texts, width):
    words = make_words(texts)
    _, starts, ends = words.windows(width)
    ngrams = list(map(tuple, words.spell(starts, ends).to_pylist()))
    hashes = RollingHasher(words.hashes())(starts, ends).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_long_word_hashes_differ_on_any_single_byte_change():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    variants += ["a" * length for length in range(1, 42)]
    assert len(set(make_words(variants).hashes().tolist())) == len(variants)


@given(TEXTS)
def test_shingle_sets_are_deduplicated(texts):
    tokenized = [text.encode().split() for text in texts]
    sizes = [len(set(zip(words, words[1:]))) or len(words) for words in tokenized]
    assert ShingleSets(make_words(texts), 2).sizes.tolist() == sizes


def test_signature_match_rate_approximates_jaccard_similarity():
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    starts = [base + shift for base in range(0, 20_000, 100) for shift in (0, 10)]
    texts = [make_range_text(start, start + 70) for start in starts]
    signatures = ShingleSets(make_words(texts), 1).signatures(128)
    matches = signatures[::2] == signatures[1::2]
    assert abs(matches.mean() - 0.75) < 0.01
    assert abs(matches.reshape(-1, 4).all(axis=1).mean() - 0.75**4) < 0.02


def test_shuffled_chain_collapses_to_single_root():
    chain = np.random.default_rng(0).permutation(5000)
    nodes, roots = compute_spanning_edges(chain[1:], chain[:-1])
    assert nodes.tolist() == list(range(1, 5000)) and not roots.any()


def test_chunks_cover_every_row_once():
    texts = [None, "a" * 600_000, *["b"] * 5000]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) == 3
    for row_slice, chunk in chunks:
        assert chunk == [(text or "").encode() for text in texts[row_slice]]
    assert sum(len(chunk) for _, chunk in chunks) == len(texts)
