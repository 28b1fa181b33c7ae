import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from cartera.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copy_groups,
    split_duplicate_candidates,
)
from tests.llm.corpus import create_corpus_df, edge_case_corpus
from tests.support import row_multiset, collect_rows, collect_values


def brute_force(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_groups_match_brute_force_with_multiple_filters(spark):
    groups = exact_copy_groups(
        create_corpus_df(spark, edge_case_corpus()), keys_per_filter=100
    )
    assert sorted(collect_rows(groups)) == brute_force(edge_case_corpus())


def test_candidates_include_cross_partition_duplicates_with_few_false_positives(spark):
    text = (col("id") % 19_900).cast("string").alias("text")
    docs = spark.range(20_000, numPartitions=5).select(col("id").alias("doc_id"), text)
    unique_df, candidates_df = split_duplicate_candidates(docs, keys_per_filter=20_000)
    candidate_ids = collect_values(candidates_df, "doc_id")
    assert {*range(100), *range(19_900, 20_000)} <= set(candidate_ids)
    assert len(candidate_ids) < 200 + 20_000 / 200
    assert unique_df.count() + len(candidate_ids) == 20_000


def test_removes_duplicate_rows_and_keeps_all_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "a\tb"),
        (3, "c"),
        (None, "c"),
        (None, "c"),
        (4, None),
    ]
    docs = create_corpus_df(spark, rows)
    groups = collect_rows(exact_copy_groups(docs), "doc_id", "keep_id", "group_size")
    assert sorted(groups) == [(2, 2, 3), (3, 2, 3), (3, 3, 1), (4, 4, 1)]

    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(collect_rows(deduped_df, "row", "kept")) == {("own row", "own kept")}
    assert row_multiset(deduped_df, "doc_id", "text") == {
        (2, "a b"): 1,
        (3, "c"): 1,
        (None, "c"): 2,
        (4, None): 1,
    }


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(drop_exact_duplicates(create_corpus_df(spark, []))) == []
