"""Exact deduplication, using a two-pass Bloom filter to avoid shuffling unique documents.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. The document with the smallest ``doc_id`` in each group is kept.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, lit, sha2, substring

from cartera.llm.bloom import KEYS_PER_FILTER, build_bloom_filter
from cartera.llm.frames import (
    Workspace,
    skew_aware_join,
    select_texts_with_id,
    collapse_whitespace,
    union_all,
    unpack_rows,
    pack_rows,
)


def exact_copy_groups(
    docs: DataFrame, *, keys_per_filter: int = KEYS_PER_FILTER
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are read once to compute their hashes. The first pass over the hashes builds a Bloom
    filter of possible duplicates, and the second emits all other rows directly as singleton groups.
    Hashes are split into shards of about ``keys_per_filter`` keys, each with its own filter, so
    filter size and false positive rate do not depend on corpus size.

    Null text is treated as empty. Rows with a null id are dropped. Rows with the same id and text
    all count towards ``group_size`` but appear once in the output.
    """
    unique_df, candidates_df = split_duplicate_candidates(docs, keys_per_filter)
    singletons_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    groups_df = singletons_df.unionByName(_group_duplicate_candidates(candidates_df))
    return groups_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, preserving all columns. Rows with a null id are always kept."""
    groups_df = exact_copy_groups(docs).filter("group_size > 1")
    duplicates_df = Workspace(docs.sparkSession).stage(
        groups_df.select("doc_id", "text_sha256", "kept")
    )
    packed_df = pack_rows(docs)
    might_be_duplicate = build_bloom_filter(duplicates_df.select("doc_id"))
    is_candidate = col("doc_id").isNotNull() & might_be_duplicate("doc_id")

    key_cols = ["doc_id", "text_sha256"]
    hashed_df = packed_df.filter(is_candidate).select(
        "row", "doc_id", _text_hash("row.text")
    )
    retained_df = hashed_df.join(
        duplicates_df.filter("NOT kept"), key_cols, "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy("row.text"))
    deduplicated_df = retained_df.withColumn("place", row_number).filter("place = 1")
    return unpack_rows(
        packed_df.filter(~is_candidate)
        .select("row")
        .union(deduplicated_df.select("row"))
    )


def split_duplicate_candidates(
    docs: DataFrame, keys_per_filter: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ids and text hashes of guaranteed-unique documents and of duplicate candidates."""
    texts_df = select_texts_with_id(docs)
    workspace = Workspace(docs.sparkSession)
    num_shards = max(1, math.ceil(texts_df.count() / keys_per_filter))
    hashes_df = texts_df.select("doc_id", _text_hash("text")).withColumn(
        "shard", _hash_slice(1) % num_shards
    )
    with Workspace(docs.sparkSession) as temp_workspace:
        hashes_df = temp_workspace.stage(hashes_df)
        if num_shards > 1:
            # Coalesce first, or each of the many scan tasks would write a small file to every shard.
            hashes_df = temp_workspace.stage(hashes_df.coalesce(num_shards), "shard")
        shard_dfs = (
            hashes_df.filter(col("shard") == shard) for shard in range(num_shards)
        )
        flagged_df = union_all(
            workspace.stage(_flag_duplicate_candidates(shard_df))
            for shard_df in shard_dfs
        )
    return flagged_df.filter("NOT suspect").drop("suspect"), flagged_df.filter(
        "suspect"
    ).drop("suspect")


def _text_hash(text_col: str) -> Column:
    return sha2(collapse_whitespace(text_col), 256).alias("text_sha256")


def _hash_slice(start_pos: int) -> Column:
    """Extract 15 hex digits (60 bits) of ``text_sha256`` as a long, from 1-based ``start_pos``."""
    return conv(substring("text_sha256", start_pos, 15), 16, 10).cast("long")


def _flag_duplicate_candidates(shard_df: DataFrame) -> DataFrame:
    key = _hash_slice(16)
    might_be_duplicate = build_bloom_filter(
        shard_df.select(key.alias("key")), repeated=True
    )
    return shard_df.select(
        "doc_id", "text_sha256", might_be_duplicate(key).alias("suspect")
    )


def _group_duplicate_candidates(candidates_df: DataFrame) -> DataFrame:
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return skew_aware_join(candidates_df, groups_df, "text_sha256").distinct()
