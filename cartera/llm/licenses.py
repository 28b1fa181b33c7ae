"""Detect license notices in text using MinHash LSH retrieval and containment verification.

Templates are grouped by length. For each group, a text is split into overlapping windows so that
any passage of that length fits entirely within one window. A window that contains enough of a
template has a known minimum Jaccard similarity with it, which determines the number of bands needed
for a collision with high probability. Each candidate is then verified against the template's exact
shingle set.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_sort,
    arrow_udf,
    col,
    lit,
    struct,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from cartera.llm.arrays import (
    iter_bounded_slices,
    apply_in_slices,
    mix64,
    sizes_to_offsets,
    expand_group_indices,
)
from cartera.llm.frames import unpack_rows
from cartera.llm.license_templates import LICENSE_KINDS, LICENSES, License
from cartera.llm.minhash import min_hashes
from cartera.llm.words import LETTERS_AND_DIGITS, Words, hash_windows

_SHINGLE_WORDS = 3
_HASHES_PER_BAND = 2
# A passage with inserted words is still detected up to this multiple of its template's length.
_MAX_SPAN_RATIO = 1.25
_MINHASH_BATCH_SIZE = 2**20

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "kind": pa.string(),
            "containment": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class _Template:
    license: License
    shingles: np.ndarray
    needed: int


@dataclass(frozen=True)
class _Match:
    """A template match with ``found`` shingles, spanning words ``first`` to ``last`` inclusive."""

    template: _Template
    found: int
    first: int
    last: int

    @property
    def strength(self) -> tuple[int, int]:
        """Ranking key: matched minus missing shingles, with ties going to the shorter span."""
        return 2 * self.found - len(self.template.shingles), self.first - self.last


def compute_required_bands(similarity: float, miss_probability: float) -> int:
    """Return the fewest LSH bands that miss a pair this similar with at most ``miss_probability``."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**_HASHES_PER_BAND))
    )


@dataclass(frozen=True)
class _BandIndex:
    """LSH index of templates, for windows of ``2 * stride`` shingles spaced ``stride`` apart."""

    stride: int
    bands: int
    templates: Sequence[_Template]
    keys: np.ndarray

    @classmethod
    def of(
        cls, templates: Sequence[_Template], stride: int, miss_probability: float
    ) -> "_BandIndex":
        min_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        bands = compute_required_bands(min_similarity, miss_probability)
        shingles = np.concatenate([template.shingles for template in templates])
        sizes = [len(template.shingles) for template in templates]
        return cls(stride, bands, templates, _band_keys(shingles, sizes, bands))

    def matches(
        self, words: Words, shingles: np.ndarray, candidate_positions: np.ndarray
    ) -> Iterator[_Match]:
        """Retrieve candidate templates for each eligible window and yield the verified matches."""
        starts, ends = self._windows(words, candidate_positions)
        hash_counts = np.full(len(starts), self.bands * _HASHES_PER_BAND)
        for chunk in iter_bounded_slices(hash_counts, _MINHASH_BATCH_SIZE):
            for window, template in self._retrieve(
                shingles, starts[chunk], ends[chunk]
            ):
                start = starts[chunk][window]
                end = ends[chunk][window]
                hits = shingles[start:end, None] == template.shingles
                if (n_matched := np.count_nonzero(hits.any(axis=0))) >= template.needed:
                    first_hits = start + hits.argmax(axis=0)[hits.any(axis=0)]
                    yield _Match(
                        template,
                        n_matched,
                        first_hits.min(),
                        first_hits.max() + _SHINGLE_WORDS - 1,
                    )

    def _windows(
        self, words: Words, candidate_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) shingle position of each window.

        ``candidate_positions`` lists the shingles whose words are all in the template vocabulary.
        Windows with too few of these to match any template are pruned before hashing.
        """
        text_indices = words.text_of(candidate_positions)
        aligned_starts = (
            candidate_positions
            - (candidate_positions - words.offsets[text_indices]) % self.stride
        )
        previous_starts = (aligned_starts - self.stride)[
            aligned_starts > words.offsets[text_indices]
        ]
        starts, counts = np.unique(
            np.concatenate([aligned_starts, previous_starts]), return_counts=True
        )
        starts = starts[counts >= min(template.needed for template in self.templates)]
        text_ends = words.offsets[words.text_of(starts) + 1] - _SHINGLE_WORDS + 1
        return starts, np.minimum(starts + 2 * self.stride, text_ends)

    def _retrieve(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, _Template]]:
        window_indices, offsets = expand_group_indices(ends - starts)
        window_keys = _band_keys(
            shingles[starts[window_indices] + offsets], ends - starts, self.bands
        )
        for template, template_keys in zip(self.templates, self.keys):
            for window in np.flatnonzero((window_keys == template_keys).any(axis=1)):
                yield window, template


class LicenseScanner:
    """Scan texts using LSH indexes of license templates. Index size depends only on the templates.

    A passage matches a template if it contains at least ``min_percent`` of its three-word shingles,
    ignoring case, punctuation and line breaks. The false negative rate of the LSH lookup for such
    a passage is at most ``miss_probability``.
    """

    def __init__(
        self,
        licenses: Sequence[License] = LICENSES,
        *,
        min_percent: int = 80,
        miss_probability: float = 1e-4,
    ):
        templates_by_stride = defaultdict(list)
        vocabulary = set()
        for license_ in licenses:
            for text in license_.templates:
                word_hashes = _words(pa.array([text])).hashes()
                if len(word_hashes) < _SHINGLE_WORDS:
                    raise ValueError(
                        f"a template needs {_SHINGLE_WORDS} words: {text!r}"
                    )
                shingles = _shingle_hashes(word_hashes)
                unique_shingles = np.unique(shingles)
                stride = 1 << (int(len(shingles) * _MAX_SPAN_RATIO) - 1).bit_length()
                min_matches = math.ceil(len(unique_shingles) * min_percent / 100)
                templates_by_stride[stride].append(
                    _Template(license_, unique_shingles, min_matches)
                )
                vocabulary.update(word_hashes.tolist())
        self._vocabulary = np.array(sorted(vocabulary), dtype=np.uint64)
        self._indexes = [
            _BandIndex.of(t, s, miss_probability)
            for s, t in templates_by_stride.items()
        ]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        words = _words(texts)
        word_hashes = words.hashes()
        shingles = _shingle_hashes(word_hashes)
        candidate_positions = self._possible_shingles(words, word_hashes)
        matches_by_text = defaultdict(list)
        for index in self._indexes:
            for match in index.matches(words, shingles, candidate_positions):
                matches_by_text[words.text_of(match.first)].append(match)
        results = [
            list(
                _matches_to_rows(
                    words, i, _select_non_overlapping_matches(matches_by_text[i])
                )
            )
            for i in range(len(texts))
        ]
        return pa.array(results, _MATCHES_TYPE)

    def _possible_shingles(self, words: Words, word_hashes: np.ndarray) -> np.ndarray:
        in_vocabulary = pc.is_in(word_hashes, pa.array(self._vocabulary))
        positions = np.flatnonzero(in_vocabulary.to_numpy(zero_copy_only=False))
        first_words = positions[: 1 - _SHINGLE_WORDS]
        last_words = positions[_SHINGLE_WORDS - 1 :]
        is_contiguous = last_words - first_words == _SHINGLE_WORDS - 1
        return first_words[
            is_contiguous & (words.text_of(first_words) == words.text_of(last_words))
        ]


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add the detected ``licenses``, the ``strictest`` license kind and the ``matches`` to each row.

    Each match has the ``license``, its ``kind``, the template's ``containment`` score, and the
    half-open character span from ``start`` to ``end``. When matches overlap, the one with the
    highest count of matched minus missing shingles is kept. A null or empty text has no licenses
    and a null kind. Rows are scanned independently, and existing columns with the same names are
    overwritten.
    """
    scanner = scanner or LicenseScanner()

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return apply_in_slices(scanner.scan, texts)

    scanned_df = docs.select(struct("*").alias("row"), scan("text").alias("matches"))
    matched_kinds = array_intersect(lit(list(LICENSE_KINDS)), "matches.kind")
    return unpack_rows(
        scanned_df,
        licenses=array_sort(array_distinct("matches.license")),
        strictest=try_element_at(matched_kinds, lit(-1)),
        matches=col("matches"),
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(texts, LETTERS_AND_DIGITS, lower=True)


def _shingle_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Hash the shingle starting at each word. Shingles that cross a text boundary are never used."""
    starts = np.arange(len(word_hashes) - _SHINGLE_WORDS + 1)
    return hash_windows(word_hashes, starts, _SHINGLE_WORDS)


def _band_keys(shingles: np.ndarray, sizes: Sequence[int], bands: int) -> np.ndarray:
    signatures = mix64(
        min_hashes(shingles, sizes_to_offsets(sizes), bands * _HASHES_PER_BAND)
    ).ravel()
    band_starts = np.arange(0, len(signatures), _HASHES_PER_BAND)
    return hash_windows(signatures, band_starts, _HASHES_PER_BAND).reshape(-1, bands)


def _select_non_overlapping_matches(matches: Sequence[_Match]) -> list[_Match]:
    """Greedily select non-overlapping matches, strongest first, and return them in text order."""
    selected, covered_words = [], set()
    for match in sorted(matches, key=lambda match: match.strength, reverse=True):
        span = range(match.first, match.last + 1)
        if covered_words.isdisjoint(span):
            selected.append(match)
            covered_words.update(span)
    return sorted(selected, key=lambda match: match.first)


def _matches_to_rows(
    words: Words, text_index: int, matches: Sequence[_Match]
) -> Iterator[tuple]:
    """Yield a result row for each match, converting word spans to character offsets."""
    byte_offset = words.text_offsets[text_index]
    end = 0
    for match in matches:
        start = end + len(
            words.data[byte_offset : words.starts[match.first]].decode(errors="replace")
        )
        byte_offset = words.ends[match.last]
        end = start + len(
            words.data[words.starts[match.first] : byte_offset].decode(errors="replace")
        )
        name, kind, _ = match.template.license
        yield name, kind, match.found / len(match.template.shingles), start, end
