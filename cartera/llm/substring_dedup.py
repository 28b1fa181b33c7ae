"""Remove passages that appear in an earlier document, using difference-cover anchors.

Hashing every window of every document would shuffle one record per word. Instead, shorter windows
(anchors) are hashed only where the word position modulo a period is in a difference cover. If two
documents share a full window, both are guaranteed to have an anchor at the same offset within it.
Only duplicate anchors are extended to the full windows around them, which are then compared by
128-bit hash. Document pairs are never materialized, and no duplicate window is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, size

from cartera.functions.amounts import total
from cartera.llm.arrays import (
    build_coverage_mask,
    apply_in_slices,
    flatten_lists,
    mix64,
    split_batches,
)
from cartera.llm.frames import (
    Workspace,
    select_texts_with_id,
    text_fingerprint,
    unpack_rows,
    pack_rows,
)
from cartera.llm.repeats import stack_occurrences, find_duplicate_positions
from cartera.llm.words import Words, hash_windows

# Perfect difference sets by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Shorter anchors match by chance so often that a sparser cover gives no benefit.
_MIN_ANCHOR_WORDS = 7
# Rough estimate, only used to choose the number of buckets.
_BYTES_PER_WORD = 6
# Each ``places`` value packs a window's position into these low bits and the text version above.
_POSITION_BITS = 32

_RESULT_SCHEMA = "text STRING, n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: LONG, end: LONG>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Anchors:
    """An anchor pattern of length ``period`` that detects every match of ``window`` words."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "Anchors":
        """Choose the sparsest cover whose anchors are long enough to rarely match by chance."""
        if window < 1:
            raise ValueError("a window needs at least one word")
        max_period = max(1, window - _MIN_ANCHOR_WORDS + 1)
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    @property
    def width(self) -> int:
        return self.window - self.period + 1

    @property
    def density(self) -> float:
        return len(DIFFERENCE_COVERS[self.period]) / self.period

    def hashed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield occurrence matrices for the hashed anchors of every text."""
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            text_indices, positions = words.windows(self.width)
            is_anchor = in_cover[positions % self.period]
            text_indices = text_indices[is_anchor]
            positions = positions[is_anchor]
            keys = hash_windows(
                words.hashes(), words.offsets[text_indices] + positions, self.width
            )
            yield stack_occurrences(
                keys, positions, batch["doc_id"].to_numpy()[text_indices]
            )

    def extended(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield occurrence matrices for the full windows containing an anchor in ``places``."""
        for batch in split_batches(batches):
            words = Words.of(batch["text"])
            anchor_positions, sizes = flatten_lists(batch["places"])
            base_offsets = np.repeat(words.offsets[:-1], sizes)
            word_counts = np.repeat(words.counts, sizes)
            range_starts = base_offsets + np.maximum(
                anchor_positions - self.period + 1, 0
            )
            range_ends = (
                base_offsets
                + np.minimum(anchor_positions, word_counts - self.window)
                + 1
            )
            is_valid = range_starts < range_ends
            window_starts = np.flatnonzero(
                build_coverage_mask(
                    range_starts[is_valid], range_ends[is_valid], len(words.starts)
                )
            )

            text_indices, hashes = words.text_of(window_starts), words.hashes()
            keys = (
                hash_windows(hashes, window_starts, self.window, seed)
                for seed in range(2)
            )
            versions = batch["version"].to_numpy().astype(np.int64) << _POSITION_BITS
            packed_positions = versions[text_indices] | (
                window_starts - words.offsets[text_indices]
            )
            yield stack_occurrences(
                *keys, packed_positions, batch["doc_id"].to_numpy()[text_indices]
            )


def remove_duplicate_passages(
    docs_df: DataFrame, *, window_words: int = 13
) -> DataFrame:
    """Remove every window of ``window_words`` words that also appears in an earlier document.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller
    ``doc_id``. Windows are matched against the original input, and repeats that occur only within
    one document are kept.

    Returns every row with its deduplicated ``text``, plus ``n_words`` (before removal),
    ``n_removed`` and ``removed``, the half-open spans of word positions. These overwrite columns
    of the same name. The remaining text keeps its whitespace, and a text with nothing to remove
    is unchanged, including null. Rows with a null id are excluded from matching, and rows with the
    same id are not deduplicated against each other.
    """
    anchors = Anchors.for_window(window_words)
    texts_df = select_texts_with_id(docs_df)
    estimated_words = (
        texts_df.agg(total(octet_length("text"))).first()[0] // _BYTES_PER_WORD
    )
    with Workspace(docs_df.sparkSession) as workspace:
        shared_anchors_df = workspace.stage(
            find_duplicate_positions(
                texts_df,
                anchors.hashed,
                expected=int(estimated_words * anchors.density),
            )
        )
        num_shared_anchors = shared_anchors_df.agg(total(size("places"))).first()[0]
        duplicates_df = find_duplicate_positions(
            texts_df.join(shared_anchors_df, "doc_id").withColumn(
                "version", text_fingerprint("text")
            ),
            anchors.extended,
            expected=min(num_shared_anchors * anchors.period, estimated_words),
            key_width=2,
            in_earlier_document=True,
        )
        duplicates_df = Workspace(docs_df.sparkSession).stage(duplicates_df)

    @arrow_udf(_RESULT_SCHEMA)
    def remove_passages(
        text: pa.Array, version: pa.Array, places: pa.Array
    ) -> pa.Array:
        return apply_in_slices(
            partial(_remove_windows, window=window_words), text, version, places
        )

    df = pack_rows(docs_df).join(duplicates_df, "doc_id", "left")
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a downstream filter.
    remove_passages_udf = remove_passages.asNondeterministic()
    df = df.withColumn(
        "cut", remove_passages_udf("row.text", text_fingerprint("row.text"), "places")
    )
    return unpack_rows(
        df, **{name: col("cut")[name] for name in df.select("cut.*").columns}
    )


def _remove_windows(
    texts: pa.Array, versions: pa.Array, places: pa.Array, window: int
) -> pa.StructArray:
    words = Words.of(texts)
    window_starts = _repeated_windows(words, versions.to_numpy(), places, window)
    removal_mask = build_coverage_mask(
        window_starts, window_starts + window, len(words.starts)
    )

    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in range(len(texts))]
    for text_index in np.unique(words.text_of(window_starts)):
        text_mask = removal_mask[
            words.offsets[text_index] : words.offsets[text_index + 1]
        ]
        span_bounds = np.flatnonzero(np.diff(text_mask, prepend=False, append=False))
        spans[text_index] = list(map(tuple, span_bounds.reshape(-1, 2).tolist()))
        cleaned_texts[text_index] = _remove_word_spans(words, text_index, span_bounds)
    columns = {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            [sum(end - start for start, end in s) for s in spans], pa.int64()
        ),
        "removed": pa.array(spans, _SPANS_TYPE),
    }
    return pa.record_batch(columns).to_struct_array()


def _repeated_windows(
    words: Words, versions: np.ndarray, places: pa.Array, window: int
) -> np.ndarray:
    """Return the start indices of the windows at ``places`` and of their copies in the same text.

    A window that occurs several times in a text may have been reported at only one position.
    """
    reported, sizes = flatten_lists(places)
    reported_text_indices = np.repeat(np.arange(len(sizes)), sizes)
    version_matches = reported >> _POSITION_BITS == versions[reported_text_indices]
    reported = (words.offsets[reported_text_indices] + reported % 2**_POSITION_BITS)[
        version_matches
    ]

    text_indices, positions = words.windows(window)
    in_affected_text = sizes[text_indices] > 0
    text_indices = text_indices[in_affected_text]
    window_starts = words.offsets[text_indices] + positions[in_affected_text]
    keys = hash_windows(words.hashes(), window_starts, window) ^ mix64(text_indices)
    is_duplicate = pc.is_in(
        keys, pa.array(keys[np.searchsorted(window_starts, reported)])
    )
    return window_starts[is_duplicate.to_numpy(zero_copy_only=False)]


def _remove_word_spans(words: Words, text_index: int, span_bounds: np.ndarray) -> bytes:
    """Return a text with the given word spans and their trailing whitespace removed."""
    start = words.text_offsets[text_index]
    end = words.text_offsets[text_index + 1] - 1
    word_starts = np.append(
        words.starts[words.offsets[text_index] : words.offsets[text_index + 1]], end
    )
    byte_bounds = [start, *word_starts[span_bounds], end]
    return b"".join(
        words.data[left:right]
        for left, right in zip(byte_bounds[::2], byte_bounds[1::2])
    )
