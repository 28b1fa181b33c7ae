"""Test the predefined corpus queries against their reference SQL, and the pipeline end to end."""

import random
import subprocess
import sys

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from cartera.llm import queries
from cartera.llm.licenses import LicenseScanner
from cartera.plain_sql import load_plain_sql
from tests.llm.corpus import apply_random_edits, prose
from tests.support import row_multiset, collect_rows, collect_values

EXACT_QUERIES = [
    queries.common_lines_dropped,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages_cut,
]


def write_corpus(folder, texts, toxic_labels):
    ids = pa.array(range(len(texts)), pa.int64())
    lengths = pa.array([text and len(text) or None for text in texts], pa.int64())
    documents = {
        "doc_id": ids,
        "text": pa.array(texts, pa.string()),
        "n_chars": lengths,
    }
    pq.write_table(pa.table(documents | {"n_words": ids}), folder / "documents.parquet")
    labels = {
        "doc_id": ids[: len(toxic_labels)],
        "toxic": pa.array(toxic_labels, pa.int32()),
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_sample_documents(spark, sample_folder, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_plain_sql(query)).to_arrow_table()
    actual = query(spark, sample_folder).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert row_multiset(actual) == row_multiset(expected)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rng = random.Random(0)
    texts = [prose(rng, 30) + " zzap" * (n % 3 == 0) for n in range(90)]
    labels = [int(n % 3 == 0) for n in range(90)]
    before = sorted(
        collect_rows(
            queries.toxicity_scores(spark, write_corpus(tmp_path, texts, labels))
        )
    )
    flipped_labels = [
        label ^ held_out for label, (_, held_out, _, _) in zip(labels, before)
    ]
    after = queries.toxicity_scores(
        spark, write_corpus(tmp_path, texts, flipped_labels)
    )
    assert flipped_labels != labels
    assert sorted(collect_rows(after)) == before


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    # "zzap" is a placeholder for a toxic word.
    toxic = [" zzap ".join(prose(rng, 40) for _ in range(4)) for _ in range(40)]
    clean = [prose(rng, 150) for _ in range(160)]
    prefix = prose(rng, 100)
    passage = " ".join(clean[2].split()[30:90])
    duplicates = [
        clean[0].replace(" ", "\n"),
        apply_random_edits(rng, clean[1], 1),
        f"{prefix} {passage}",
    ]
    texts = [*toxic, *clean, *duplicates, passage, None]
    folder = write_corpus(tmp_path, texts, [1] * 40 + [0] * 120)

    docs = queries.read_corpus_table(spark, folder)
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        output_df = spark.read.parquet(f"{folder}/{name}")
        assert output_df.dtypes == docs.dtypes
        removed_ids.append(
            set(collect_values(docs, "doc_id"))
            - set(collect_values(output_df, "doc_id"))
        )
        docs = output_df
    assert removed_ids == [set(range(40)), {200}, {201}, {203}]
    expected = [*enumerate(clean, start=40), (202, f"{prefix} "), (204, None)]
    assert sorted(collect_rows(docs)) == [
        (n, text, text and len(text), n) for n, text in expected
    ]

    packed = collect_rows(corpus_pipeline.run(spark, folder), "doc_id", "n_tokens")
    assert sorted(packed) == [(n, len((text or "").split())) for n, text in expected]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )


def test_pickled_task_runs_without_library_installed(tmp_path):
    script = (
        "print(pickle.load(sys.stdin.buffer)(pyarrow.array(['under the MIT License'])))"
    )
    command = [sys.executable, "-I", "-c", f"import pickle, pyarrow, sys; {script}"]
    pickled_scan = cloudpickle.dumps(LicenseScanner().scan)
    assert b"MIT" in subprocess.check_output(command, input=pickled_scan, cwd=tmp_path)
