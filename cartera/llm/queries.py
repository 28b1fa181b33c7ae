"""Queries that run the corpus operators on a folder of input tables with preset parameters."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, trim

from cartera.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    substring_dedup,
    toxicity,
    url_filter,
)
from cartera.llm.frames import collapse_whitespace, configure_text_batch_sizes
from cartera.llm.url_filter import ALLOW, BLOCK, UrlRule
from cartera.sources.inputs import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from ``folder``. Also sets the session's batch sizes to suit full documents."""
    configure_text_batch_sizes(spark)
    return spark.read.parquet(table_path(folder, table_name))


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_default_toxicity_model(
    spark: SparkSession, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labeled documents, excluding the holdout set."""
    docs = read_corpus_table(spark, folder)
    labels = read_corpus_table(spark, folder, "labels")
    return toxicity.train_toxicity_model(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, folder)
    score = toxicity.toxicity_score(train_default_toxicity_model(spark, folder))
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each sequence to a batch and slot, treating words as tokens."""
    return packing.pack_into_batches(
        read_corpus_table(spark, folder), packing.word_count()
    )


def common_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of the remaining text."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    cleaned_df = line_dedup.apply_line_bitmaps(docs, line_dedup.line_keep_bitmaps(docs))
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def token_digests(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    path = rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    vocabulary = bpe.Vocabulary.from_rank_file(path)
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    return bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.exact_copy_groups(read_corpus_table(spark, folder))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's similarity edges and cluster, using a cosine threshold of 0.9."""
    return embedding_dedup.similar_vector_groups(
        read_corpus_table(spark, folder, "embeddings")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return near_dedup.near_copy_groups(
        read_corpus_table(spark, folder), shingle_words=4
    )


def url_verdicts(pages: DataFrame, labeled_urls: DataFrame) -> DataFrame:
    """Classify each page's URL using ``URL_RULES`` and a model trained on the labeled URLs."""
    model = url_filter.train_url_model(labeled_urls)
    return url_filter.classify_urls(
        pages.select("page_id", "url"), model, URL_RULES
    ).drop("url")


def repeated_passages_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a hash of the kept text."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    digest = sha2(trim(collapse_whitespace("text")), 256).alias("kept_sha256")
    deduped_df = substring_dedup.remove_duplicate_passages(docs)
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and their character spans."""
    scanned_df = licenses.scan_licenses(read_corpus_table(spark, folder))
    return scanned_df.select("doc_id", "licenses", "strictest", "matches")
