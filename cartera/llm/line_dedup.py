"""Deduplicate lines across documents using only built-in DataFrame functions.

Lines are compared by hash. The hashes are range-partitioned and sorted by document and position, so
the occurrence to keep comes first in its group and duplicates are flagged in a single pass. The
result is a small run-length encoded bitmap per document, which can be stored or applied to the
texts later.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    desc,
    flatten,
    get,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    xxhash64,
)

from cartera.llm.frames import (
    Workspace,
    detect_skewed_keys,
    select_texts_with_id,
    null_to_empty,
    text_fingerprint,
    unpack_rows,
    pack_rows,
)

_HASH_COLUMNS = ["high_hash", "low_hash"]


def line_keep_bitmaps(
    docs: DataFrame, *, min_chars: int = 20, min_docs: int = 3, keep_newest: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``flips`` for each document that has lines to drop.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents, its lines are dropped from all but one document: the one with the
    largest id if ``keep_newest`` is set, otherwise the one with the smallest.

    ``flips`` is the run-length encoded keep bitmap: it starts as "keep" and toggles at each listed
    zero-based line number. ``version`` is a hash of the text the bitmap was computed from.
    Rows with a null id are ignored, and rows with the same id count as one document.
    """
    workspace = Workspace(docs.sparkSession)
    with Workspace(docs.sparkSession) as temp_workspace:
        lines_df = temp_workspace.stage(
            _line_hashes(select_texts_with_id(docs), min_chars)
        )
        # Salt very common lines to avoid skew. Only each salt's top-ranked documents are re-ranked.
        hot_keys = detect_skewed_keys(lines_df, _HASH_COLUMNS)
        flagged_df = _flag_duplicate_lines(
            hot_keys.deal_out(lines_df), hot_keys.salted_key, min_docs, keep_newest
        )
        flagged_df = workspace.stage(
            flagged_df.filter(col("dropped") | hot_keys.holds_row())
        )

    dropped_df = flagged_df.filter("dropped")
    if hot_keys:
        needs_rerank = hot_keys.holds_row() & (col("rank") <= min_docs)
        reranked_df = _flag_duplicate_lines(
            flagged_df.filter(needs_rerank), _HASH_COLUMNS, min_docs, keep_newest
        )
        dropped_df = dropped_df.filter(~needs_rerank).unionByName(
            reranked_df.filter("dropped")
        )
    line_numbers_df = dropped_df.groupBy("doc_id", "version").agg(
        collect_set("line").alias("lines")
    )
    return line_numbers_df.select(
        "doc_id", "version", _run_boundaries(col("lines")).alias("flips")
    )


def apply_line_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each row's ``text`` and add ``n_lines`` and ``n_dropped``.

    Existing columns with the same names are overwritten. A null or empty text counts as one empty
    line and is returned as an empty string.
    """
    df = pack_rows(docs).withColumn("version", text_fingerprint("row.text"))
    df = df.join(bitmaps, ["doc_id", "version"], "left").withColumn(
        "lines", _split_lines("row.text")
    )
    flips = coalesce("flips", array().cast("array<int>"))
    df = df.withColumn("edges", concat(array(lit(0)), flips, array(size("lines"))))

    def slice_kept_run(edge_index: Column) -> Column:
        start = get("edges", edge_index)
        end = get("edges", edge_index + 1)
        return F.slice("lines", start + 1, end - start)

    kept_runs = transform(sequence(lit(0), size("edges") - 2, lit(2)), slice_kept_run)
    return unpack_rows(
        df.withColumn("kept", flatten(kept_runs)),
        text=array_join("kept", "\n"),
        n_lines=size("lines").cast("long"),
        n_dropped=(size("lines") - size("kept")).cast("long"),
    )


def _split_lines(text_col: str) -> Column:
    return split(null_to_empty(text_col), "\n")


def _line_hashes(texts_df: DataFrame, min_chars: int) -> DataFrame:
    versioned_df = texts_df.withColumn("version", text_fingerprint("text"))
    lines_df = versioned_df.select(
        "doc_id", "version", posexplode(_split_lines("text")).alias("line", "raw")
    )
    stripped_df = lines_df.withColumn("stripped", btrim("raw", lit(string.whitespace)))
    dedup_key = translate("stripped", string.ascii_uppercase, string.ascii_lowercase)
    keyed_df = stripped_df.filter(length("stripped") >= min_chars).withColumn(
        "key", dedup_key
    )
    hash_cols = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    )
    return keyed_df.select(*hash_cols, "doc_id", "version", "line")


def _flag_duplicate_lines(
    lines_df: DataFrame, key_cols: Sequence[str], min_docs: int, keep_newest: bool
) -> DataFrame:
    """Rank the documents that contain each key and flag the lines to drop."""
    doc_order = desc("doc_id") if keep_newest else asc("doc_id")
    sorted_df = lines_df.repartitionByRange(*key_cols).sortWithinPartitions(
        *key_cols, doc_order, "line"
    )
    window = Window.partitionBy(*key_cols)
    ranked_df = sorted_df.withColumn(
        "rank", dense_rank().over(window.orderBy(doc_order))
    )
    return ranked_df.withColumn(
        "dropped", (F.max("rank").over(window) >= min_docs) & (col("rank") > 1)
    )


def _run_boundaries(numbers: Column) -> Column:
    """Return the sorted start (inclusive) and end (exclusive) of each run of consecutive numbers."""
    successors = transform(numbers, lambda number: number + 1)
    starts = array_except(numbers, successors)
    ends = array_except(successors, numbers)
    return sort_array(concat(starts, ends))
