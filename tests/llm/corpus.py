"""A small synthetic corpus covering the edge cases that the operators must handle."""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartera.sources.literals import literal_rows

Docs = Sequence[tuple[int | None, str | None]]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row version bucket places cut lines kept flips rank score matches n_words n_tokens n_lines "
    "text_sha256 digest component host length ids decoded a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def prose(draw: random.Random, words: int) -> str:
    syllables = "ka lo mi ren tu sha vé ño ist or".split()
    return " ".join(
        "".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for position in draw.sample(range(len(words)), num_edits):
        words[position] = f"edit{draw.randrange(10**9)}"
    return " ".join(words)


def edge_case_corpus() -> Docs:
    """Return documents with exact and near duplicates, shared lines and degenerate texts.

    Ids are unique and shuffled.
    """
    draw = random.Random(1)
    banner = prose(draw, 8)
    passage = prose(draw, 30)
    original = prose(draw, 120)
    texts = [
        None,
        None,
        "",
        " ",
        "\n\t",
        "one",
        "ONE",
        "two  words",
        "\u00a0",
        "É é\x00😀",
    ]
    texts += [
        "x" * 5_000,
        "x" * 5_000,
        "x" * 4_999 + "y",
        "ha " * 400,
        "ha " * 30,
        "ha ho " * 50,
    ]
    texts += [
        original,
        original.upper(),
        original.replace(" ", " \r\n"),
        f" {original}",
    ]
    texts += [original] * 60 + [
        apply_random_edits(draw, original, num_edits)
        for num_edits in (1, 2, 3, 4, 5) * 6
    ]
    texts += [f"{banner}\n{prose(draw, 25)}\n\n\t{banner.title()} " for _ in range(150)]
    texts += [
        f"{prose(draw, offset)} {passage}\n{prose(draw, 9)}" for offset in range(16)
    ]
    texts += [
        "\n".join(prose(draw, 10) for _ in range(3_000)) + f"\n{banner}\n{passage}"
    ]
    ids = [-(2**63), 2**63 - 1, *draw.sample(range(-50, 5_000), len(texts) - 2)]
    draw.shuffle(ids)
    return list(zip(ids, texts))


def create_corpus_df(spark: SparkSession, docs: Docs) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns to test for name collisions."""
    df = literal_rows(spark, docs, "doc_id BIGINT, text STRING").coalesce(3)
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})
