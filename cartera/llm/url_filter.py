"""Allow or block pages by URL, using a matching rule or falling back to a classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it
generalizes to hosts that resemble those in the training data.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from cartera.llm.arrays import (
    iter_bounded_slices,
    mix64,
    sizes_to_offsets,
    expand_group_indices,
)
from cartera.llm.frames import null_to_empty, unpack_rows
from cartera.llm.logistic import fit_logistic, sigmoid
from cartera.llm.words import hash_windows

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GRAM_SIZES = (3, 4, 5)
_URL_BYTES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per n-gram hash bucket, followed by the bias."""

    weights: np.ndarray

    def probabilities(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        margins = np.zeros(len(hosts))
        sizes = pc.add(pc.binary_length(hosts), pc.binary_length(paths)).to_numpy()
        for chunk in iter_bounded_slices(sizes, _URL_BYTES_PER_CHUNK):
            rows, columns, values = _extract_features(
                hosts[chunk], paths[chunk], len(self.weights) - 1
            )
            margins[chunk] = np.bincount(rows, values * self.weights[columns])
        return pa.array(np.where(sizes > 0, sigmoid(margins), 0.0))


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    host = regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_rows: int = 20_000,
    hash_bits: int = 16,
    ridge: float = 0.01,
) -> UrlModel:
    """Train on ``url`` and the boolean ``blocked``, sampling at most ``max_rows`` rows by hash.

    Rows with nulls and duplicate rows are dropped. With no training rows, the model blocks nothing.
    """
    valid_df = labelled_df.select(
        "url", col("blocked").cast("int").alias("blocked")
    ).dropna()
    sample_df = (
        valid_df.distinct().orderBy(xxhash64("url"), "url", "blocked").limit(max_rows)
    )
    hosts, paths, blocked = sample_df.select(
        url_host("url"), url_path("url"), "blocked"
    ).toArrow()
    features = _extract_features(hosts, paths, 2**hash_bits)
    return UrlModel(
        fit_logistic(*features, blocked.to_numpy(), width=2**hash_bits + 1, ridge=ridge)
    )


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` columns derived from ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    ``rule`` is null and the page is blocked when it scores above ``threshold``. A URL that is null
    or has no ``://`` gets an empty host and path, and scores 0. Rows are classified independently,
    with no shuffle, and the output columns overwrite any of the same name.
    """

    @arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return model.probabilities(hosts, paths)

    df = pages_df.select(
        struct("*").alias("row"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    df = df.withColumns({"ruling": _match_rule(rules), "score": score("host", "path")})
    prediction = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return unpack_rows(
        df,
        host=col("host"),
        path=col("path"),
        rule=col("ruling.name"),
        verdict=coalesce("ruling.verdict", prediction),
        score=col("score"),
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching a row's ``host`` and ``path``."""
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_features(
    hosts: pa.Array, paths: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram and bias features in COO format. Host and path use different hash seeds."""
    num_urls = len(hosts)
    entries = [(np.arange(num_urls), np.full(num_urls, width), np.ones(num_urls))]
    for seed, component in enumerate((hosts, paths)):
        # Normalize numbers so that the model does not overfit to page numbers in the training data.
        normalized = pc.replace_substring_regex(component, "[0-9]+", "0")
        delimited = [f"^{value}$" for value in normalized.to_pylist()]
        lengths = np.array([len(value) for value in delimited], dtype=np.int64)
        char_hashes = mix64(
            np.frombuffer("".join(delimited).encode("utf-32-le"), dtype="<u4")
        )
        for size in _GRAM_SIZES:
            rows, positions = expand_group_indices(np.maximum(lengths - size + 1, 0))
            ngram_hashes = hash_windows(
                char_hashes, sizes_to_offsets(lengths)[rows] + positions, size, seed
            )
            entries.append(
                (rows, (ngram_hashes % width).astype(np.int64), lengths[rows] ** -0.5)
            )
    rows, columns, values = map(np.concatenate, zip(*entries))
    return rows, columns, values
