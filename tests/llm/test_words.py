import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cartera.llm.arrays import iter_bounded_slices
from cartera.llm.minhash import min_hashes
from cartera.llm.words import Words
from tests.llm.corpus import ascii_lower, split_words

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", "\x00", "a", "A", "É", "😀", "abcdefgh" * 2]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=8
)


@given(TEXTS)
def test_tokens_and_hashes_match_reference_split(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [split_words(ascii_lower(text)) for text in texts]
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, [])
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_and_are_bounded(weights):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in iter_bounded_slices(np.array(weights, dtype=int), 10)
    ]
    assert sum(chunks, []) == weights
    assert all(chunk and sum(chunk[:-1]) <= 10 for chunk in chunks)


def test_minhash_match_counts_are_binomial_in_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(
        2**64, size=(2_000, 100), dtype=np.uint64
    )
    offsets = np.arange(2_001) * 90
    left, right = (
        min_hashes(s.ravel(), offsets, 200) for s in (hashes[:, :90], hashes[:, 10:])
    )
    match_counts = (left == right).sum(axis=1)
    assert abs(match_counts.mean() - 200 * 0.8) < 0.5
    assert abs(match_counts.std() - (200 * 0.8 * 0.2) ** 0.5) < 0.4
