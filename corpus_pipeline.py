"""Pipeline from raw documents to training batches; each stage reads the previous stage's output."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cartera.llm.exact_dedup import drop_exact_duplicates
from cartera.llm.frames import Workspace, unpack_rows, pack_rows
from cartera.llm.near_dedup import drop_near_duplicates
from cartera.llm.packing import pack_into_batches, word_count
from cartera.llm.queries import read_corpus_table, train_default_toxicity_model
from cartera.llm.substring_dedup import remove_duplicate_passages
from cartera.llm.toxicity import drop_toxic
from cartera.session import build_session


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    return drop_toxic(docs, train_default_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document of each group."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, and drop documents left empty as a result."""
    packed_df = pack_rows(docs).withColumn("text", col("row.text"))
    deduped_df = remove_duplicate_passages(packed_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_rows(deduped_df, text=col("text"), n_chars=n_chars)


def in_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack word sequences into batches by length bucket."""
    return pack_into_batches(docs, word_count())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("packing", in_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the batches."""
    return _run_stages(spark, sf_dir)[1]


def main() -> None:
    """Write the cleaned documents and their batches to two new folders."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder that receives both results"
    )
    args = parser.parse_args()
    documents, batches = _run_stages(build_session("corpus pipeline"), args.input)
    documents.write.parquet(f"{args.output}/documents.parquet")
    batches.write.parquet(f"{args.output}/batches.parquet")


def _run_stages(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run all stages and return the last stage's input and output.

    Each stage's output is materialized as Parquet in the shared checkpoint directory and read back.
    It is deleted as soon as no downstream stage needs it.
    """
    result = read_corpus_table(spark, sf_dir)
    workspaces = []
    for _, stage in STAGES:
        if len(workspaces) > 1:
            workspaces.pop(0).folder.remove()
        workspaces.append(Workspace(spark))
        docs = result
        result = workspaces[-1].stage(stage(spark, result, sf_dir))
    return docs, result


if __name__ == "__main__":
    main()
