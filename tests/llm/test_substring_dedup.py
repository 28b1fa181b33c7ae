import random
from itertools import product

import pytest

from cartera.llm.repeats import BUCKET_SIZE
from cartera.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    Anchors,
    remove_duplicate_passages,
)
from tests.llm.corpus import create_corpus_df, edge_case_corpus, prose, split_words
from tests.support import row_multiset, collect_rows, settings


def brute_force(docs, width):
    seen = set()
    for doc_id, text in sorted(docs):
        words = split_words(text)
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(width)
        }
        seen.update(windows)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(words), len(removed), remaining_words


def assert_equals_brute_force(spark, docs, width):
    deduped_df = remove_duplicate_passages(
        create_corpus_df(spark, docs), window_words=width
    )
    actual = collect_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    expected = list(brute_force(docs, width))
    assert sorted((*counts, split_words(text)) for *counts, text in actual) == expected


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_every_residue(period, cover):
    assert {(a - b) % period for a, b in product(cover, cover)} == set(range(period))


def test_anchor_density_decreases_with_window_size():
    assert [Anchors.for_window(width).density for width in (2, 13, 50)] == [
        1,
        3 / 7,
        6 / 31,
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("width", [13, 28])
def test_edge_cases_match_brute_force_with_small_buckets(spark, width):
    with settings(spark, {BUCKET_SIZE: "500"}):
        assert_equals_brute_force(spark, edge_case_corpus(), width)


def test_detects_window_length_duplicates_at_every_alignment_but_not_shorter_ones(
    spark,
):
    rng, texts = random.Random(2), []
    for length, *offsets in product((12, 13), range(7), range(7)):
        passage = prose(rng, length)
        texts += [f"{prose(rng, offset)} {passage}" for offset in offsets]
    assert_equals_brute_force(spark, list(enumerate(texts)), 13)


def test_coincidental_anchor_matches_do_not_cause_false_positives(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    assert_equals_brute_force(spark, list(enumerate(texts)), 13)


def test_preserves_whitespace_and_other_columns(spark):
    docs = create_corpus_df(
        spark, [(1, "a b c a b c"), (2, " x\n\na  b\tc y\r\nz "), (3, None)]
    )
    deduped_df = remove_duplicate_passages(docs, window_words=3)
    assert sorted(collect_rows(deduped_df, "doc_id", "text", "removed", "places")) == [
        (1, "a b c a b c", [], "own places"),
        (2, " x\n\ny\r\nz ", [{"start": 1, "end": 4}], "own places"),
        (3, None, [], "own places"),
    ]


def test_handles_duplicate_and_null_ids_as_documented(spark):
    docs = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "x y a b"),
        (2, "x y a b"),
        (2, "c d e"),
    ]
    deduped_df = remove_duplicate_passages(
        create_corpus_df(spark, docs), window_words=2
    )
    expected = {(None, "a b"): 1, (1, "a b"): 2, (2, "x y "): 2, (2, "c d e"): 1}
    assert row_multiset(deduped_df, "doc_id", "text") == expected


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(remove_duplicate_passages(create_corpus_df(spark, []))) == []
