import string
from collections import defaultdict
from unittest import mock

import pytest

from cartera.llm.frames import Workspace
from cartera.llm.line_dedup import apply_line_bitmaps, line_keep_bitmaps
from tests.llm.corpus import ascii_lower, create_corpus_df, edge_case_corpus
from tests.support import row_multiset, explain_plan, collect_rows

LINE = "twenty code pointś 😀"


def brute_force(docs, select_keep_id):
    def normalize(line):
        return ascii_lower(line.strip(string.whitespace))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        key: select_keep_id(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        ), "own flips"


def deduplicate_lines(spark, docs, **options):
    df = create_corpus_df(spark, docs)
    return apply_line_bitmaps(df, line_keep_bitmaps(df, **options))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("keeper", [max, min])
def test_texts_match_brute_force_with_skewed_line(spark, keeper):
    docs = [
        *edge_case_corpus(),
        *((10_000 + n, f"{LINE}\nown {n}\n" * 20) for n in range(90)),
    ]
    result = deduplicate_lines(spark, docs, keep_newest=keeper is max)
    actual = collect_rows(result, "doc_id", "text", "n_lines", "n_dropped", "flips")
    assert sorted(actual) == sorted(brute_force(docs, keeper))


@pytest.mark.parametrize(("holders", "dropped"), [(2, 0), (3, 600)])
def test_counts_distinct_documents_for_line_split_across_partitions(
    spark, holders, dropped
):
    result = deduplicate_lines(spark, [(n, f"{LINE}\n" * 300) for n in range(holders)])
    assert sum(count for (count,) in collect_rows(result, "n_dropped")) == dropped


def test_bitmap_stores_only_transition_positions(spark):
    short_line = LINE[1:]
    text = "\n".join([LINE, LINE, short_line, "own", LINE])
    bitmaps = line_keep_bitmaps(
        create_corpus_df(spark, [(1, text), (2, LINE), (3, text), (4, short_line)])
    )
    assert sorted(collect_rows(bitmaps, "doc_id", "flips")) == [
        (1, [0, 2, 4, 5]),
        (2, [0, 1]),
    ]


def test_counts_duplicate_and_null_ids_as_documented(spark):
    below_threshold = [(1, LINE), (1, LINE), (None, LINE), (2, LINE)]
    assert row_multiset(deduplicate_lines(spark, below_threshold), "n_dropped") == {
        (0,): 4
    }
    result = deduplicate_lines(
        spark, [*below_threshold, (1, "another text"), (3, LINE)]
    )
    expected = {
        (1, ""): 2,
        (1, "another text"): 1,
        (2, ""): 1,
        (3, LINE): 1,
        (None, LINE): 1,
    }
    assert row_multiset(result, "doc_id", "text") == expected


def test_range_partitions_hashes_once_without_python_udfs(spark):
    with mock.patch.object(
        Workspace, "stage", autospec=True, side_effect=Workspace.stage
    ) as stage_spy:
        result = deduplicate_lines(spark, [(n, LINE) for n in range(3)])
    hash_plan, dedup_plan = (
        explain_plan(call.args[1]) for call in stage_spy.call_args_list
    )
    assert "rangepartitioning" in dedup_plan and "hashpartitioning" not in dedup_plan
    assert not any(
        keyword in hash_plan + dedup_plan + explain_plan(result)
        for keyword in ("Python", "Arrow")
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(deduplicate_lines(spark, [])) == []
