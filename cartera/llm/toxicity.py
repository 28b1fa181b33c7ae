"""Toxicity classification by compression distance, using two zstandard dictionaries.

Each window of a text is compressed with one dictionary trained on toxic text and one trained on
non-toxic text. The window's gain is the number of bytes saved by the toxic dictionary. A text is
scored from the number of windows that reach each of several gain thresholds, with weights
calibrated on held-out examples.

An insult saves about five bytes, but chance syllable matches change the compressed size of raw
text by more than that. Two measures remove this noise. First, texts use a fixed-width encoding,
with an eight-byte hash code each for a word, its short stem and its long stem, so only whole words
and stems match. Second, both dictionaries end with the same common words, so they differ only in
their discriminative codes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length, xxhash64

from cartera.llm.arrays import (
    apply_in_slices,
    mix64,
    expand_group_indices,
    find_run_offsets,
    iter_text_slices,
)
from cartera.llm.frames import Workspace
from cartera.llm.logistic import fit_logistic, sigmoid
from cartera.llm.words import LETTERS_AND_DIGITS, Words

_STEM_BYTES = (5, 7)
_GAIN_THRESHOLDS = (3, 5, 8, 12, 18, 26)
_FOLDS = 5

_COMMON_CODES = 200
_MAX_DISCRIMINATIVE_CODES = 4000
# Minimum lift and log-likelihood ratio for a code to count as discriminative for a class.
_MIN_LIFT = 8
_MIN_EVIDENCE = 5.5

# Keeps every window compressible. If one were stored raw, matches would not affect its size.
_PADDING = bytes(16)


@dataclass(frozen=True)
class DictionaryPair:
    """The contents of the two dictionaries, and the number of words in a window."""

    ordinary: bytes
    toxic: bytes
    window_words: int

    def features(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Aggregate the window gains into one feature row per text."""
        window_counts = -(-np.diff(offsets) // self.window_words)
        text_indices, window_indices = expand_group_indices(window_counts)
        starts = offsets[text_indices] + window_indices * self.window_words
        gains = self._gains(codes, [*starts.tolist(), len(codes)])

        hit_counts = [
            np.bincount(text_indices, gains >= threshold, len(window_counts))
            for threshold in _GAIN_THRESHOLDS
        ]
        bytes_saved = np.bincount(
            text_indices, gains * (gains >= _GAIN_THRESHOLDS[0]), len(window_counts)
        )
        sqrt_hit_rate = np.sqrt(hit_counts[0] / (window_counts + 1))
        return np.column_stack(
            [
                *np.log1p([*hit_counts, bytes_saved, window_counts]),
                sqrt_hit_rate,
                np.ones(len(sqrt_hit_rate)),
            ]
        )

    def _gains(self, codes: np.ndarray, window_offsets: list[int]) -> np.ndarray:
        compress_non_toxic = _build_compressor(self.ordinary).compress
        compress_toxic = _build_compressor(self.toxic).compress
        windows = (
            _PADDING + codes[start:end].tobytes() + _PADDING
            for start, end in pairwise(window_offsets)
        )
        return np.array(
            [
                len(compress_non_toxic(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and their calibrated feature weights, at most 70 kB in total."""

    dictionaries: DictionaryPair | None = None
    weights: np.ndarray | None = None

    def probabilities(self, texts: pa.Array) -> pa.Array:
        if self.dictionaries is None:
            return pa.array(np.zeros(len(texts)))
        codes, offsets = _encode_words(texts)
        scores = sigmoid(self.dictionaries.features(codes, offsets) @ self.weights)
        return pa.array(np.where(np.diff(offsets) > 0, scores, 0.0))


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    rows_per_class: int = 4000,
    bytes_per_class: int = 8 * 2**20,
    window_words: int = 32,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    Whole texts are sampled by a hash of the id, up to ``rows_per_class`` documents and
    ``bytes_per_class`` bytes per class. Texts larger than a fifth of the byte limit are skipped.
    The intercept is then corrected to match the toxic class prior across all labels.

    Labels that are null or have no text are ignored, and conflicting labels resolve to toxic.
    If either class has no examples, the model scores every text 0.
    """
    valid_labels_df = (
        labels_df.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = _sample_per_class(
        docs_df, valid_labels_df, rows_per_class, bytes_per_class
    )
    is_toxic = sample["toxic"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()

    texts = sample["text"].combine_chunks()
    vocabulary, code_indices, text_indices = _code_occurrences(texts, is_toxic)

    def train_dictionaries(train_mask: np.ndarray) -> DictionaryPair:
        counts = [
            np.bincount(
                code_indices[(train_mask & class_mask)[text_indices]],
                minlength=len(vocabulary),
            )
            for class_mask in (~is_toxic, is_toxic)
        ]
        contents = (
            _build_dictionary(vocabulary, class_counts, other_counts)
            for class_counts, other_counts in (counts, counts[::-1])
        )
        return DictionaryPair(*contents, window_words)

    folds = [np.arange(len(texts)) % _FOLDS == fold for fold in range(_FOLDS)]
    held_out_features = np.vstack(
        [
            train_dictionaries(~fold).features(*_encode_words(texts.filter(fold)))
            for fold in folds
        ]
    )
    rows, columns = np.indices(held_out_features.shape).reshape(2, -1)
    targets = np.concatenate([is_toxic[fold] for fold in folds])
    weights = fit_logistic(
        rows,
        columns,
        held_out_features.ravel(),
        targets,
        width=held_out_features.shape[1],
        ridge=0.1,
    )
    weights[-1] += _log_odds(valid_labels_df.agg(avg("toxic")).first()[0]) - _log_odds(
        is_toxic.mean()
    )
    return ToxicityModel(train_dictionaries(np.ones(len(texts), dtype=bool)), weights)


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that the whole text is toxic. Null and texts without words score 0."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return apply_in_slices(model.probabilities, texts)

    return score(text)


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Each row is scored independently."""
    return docs_df.filter(toxicity_score(model) < threshold)


def _log_odds(probability: float) -> float:
    return np.log(probability / (1 - probability))


def _sample_per_class(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample ``toxic`` and ``text`` in hash order, within the per-class row and byte limits."""
    hashed_df = labels_df.withColumn("draw", xxhash64("doc_id"))
    non_toxic_df, toxic_df = (
        hashed_df.filter(col("toxic") == label).orderBy("draw").limit(max_rows)
        for label in (0, 1)
    )
    texts_df = docs_df.select("doc_id", "text").join(
        broadcast(non_toxic_df.union(toxic_df)), "doc_id"
    )
    with Workspace(docs_df.sparkSession) as workspace:
        staged_df = workspace.stage(
            texts_df.filter(octet_length("text").between(1, max_bytes // _FOLDS))
        )
        class_dfs = (staged_df.filter(col("toxic") == label) for label in (0, 1))
        return pa.concat_tables(
            _take_within_byte_limit(class_df, max_bytes) for class_df in class_dfs
        )


def _take_within_byte_limit(examples_df: DataFrame, max_bytes: int) -> pa.Table:
    sizes = sorted(
        examples_df.groupBy("draw").agg(F.sum(octet_length("text"))).collect()
    )
    sample_keys, lengths = np.array(sizes, dtype=np.int64).reshape(-1, 2).T
    if len(keys_over_limit := sample_keys[lengths.cumsum() > max_bytes]):
        examples_df = examples_df.filter(col("draw") < int(keys_over_limit[0]))
    return examples_df.toArrow().sort_by("draw")


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash codes of each word and its stems, and the word offsets of each text."""
    words = Words.of(texts, LETTERS_AND_DIGITS, lower=True)
    stem_hashes = (
        mix64(
            replace(words, ends=np.minimum(words.ends, words.starts + size)).hashes()
            + size
        )
        for size in _STEM_BYTES
    )
    return np.column_stack([words.hashes(), *stem_hashes]), words.offsets


def _code_occurrences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary, and the code index and text index of each occurrence."""
    indices_by_class = (
        np.flatnonzero(class_mask).astype(np.int32)
        for class_mask in (~is_toxic, is_toxic)
    )
    chunks = (
        chunk
        for class_indices in indices_by_class
        for chunk in _distinct_word_codes(texts, class_indices)
    )
    codes, text_indices = map(np.concatenate, zip(*chunks))
    sorted_codes = np.sort(codes)
    vocabulary = sorted_codes[find_run_offsets(sorted_codes)[:-1]]
    return vocabulary, np.searchsorted(vocabulary, codes).astype(np.int32), text_indices


def _distinct_word_codes(
    texts: pa.Array, class_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the codes of the distinct words in each text of a class, with their text indices.

    A stem therefore counts once per word form, so a few texts are enough to learn an insult that
    is rarely inflected the same way twice.

    Words are also deduplicated by context: a word counts only in the first text where it appears
    between the same neighbours. Otherwise every rare word in a heavily duplicated toxic document
    would be learned as an insult.
    """
    class_texts = texts.take(class_indices)
    seen_contexts = np.zeros(0, dtype=np.uint64)
    for chunk in iter_text_slices(class_texts):
        codes, offsets = _encode_words(class_texts[chunk])
        word_codes = codes[:, 0]
        num_seen = len(seen_contexts)
        contexts = 3 * np.roll(word_codes, 1) + word_codes + 5 * np.roll(word_codes, -1)
        seen_contexts, first_indices = np.unique(
            np.concatenate([seen_contexts, contexts]), return_index=True
        )
        new_indices = first_indices[first_indices >= num_seen] - num_seen
        text_indices = class_indices[chunk].repeat(np.diff(offsets))
        order = new_indices[
            np.lexsort([text_indices[new_indices], word_codes[new_indices]])
        ]
        distinct_indices = order[
            find_run_offsets(word_codes[order], text_indices[order])[:-1]
        ]
        yield codes[distinct_indices].ravel(), text_indices[distinct_indices].repeat(
            codes.shape[1]
        )


def _build_dictionary(
    vocabulary: np.ndarray, class_counts: np.ndarray, other_counts: np.ndarray
) -> bytes:
    """Serialize a class's discriminative codes, followed by the codes common to both classes."""
    total_counts = class_counts + other_counts
    class_share = (class_counts.sum() + 1) / (
        class_counts.sum() + other_counts.sum() + 2
    )
    log_likelihood_ratio = sum(
        counts * np.log(np.maximum(counts, 1) / (np.maximum(total_counts, 1) * share))
        for counts, share in (
            (class_counts, class_share),
            (other_counts, 1 - class_share),
        )
    )
    has_min_lift = class_counts / class_share >= _MIN_LIFT * other_counts / (
        1 - class_share
    )
    discriminative = np.flatnonzero(
        has_min_lift & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    discriminative = discriminative[
        np.argsort(-log_likelihood_ratio[discriminative], kind="stable")[
            :_MAX_DISCRIMINATIVE_CODES
        ]
    ]
    shared = np.flatnonzero(
        (class_counts > 0) & (other_counts > 0) & (log_likelihood_ratio < _MIN_EVIDENCE)
    )
    common = shared[np.argsort(-total_counts[shared], kind="stable")[:_COMMON_CODES]]
    return vocabulary[np.concatenate([discriminative, common])].tobytes()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Hash chains find every dictionary entry; the faster strategies miss some on hash collisions.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=3,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
