"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from prefspark.sources.tables import create_local_df

COLUMNS = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "identity",
    "row",
    "size",
    "digest",
    "score",
    "label",
    "matches",
    "block",
    "start",
    "count",
    "n_copies",
    "turn",
    "_slice",
    "_piece",
    "strength",
    "odd.name",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, n_types: int = 5000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        make_synthetic_word(int(n_types ** rng.random())) for _ in range(n_words)
    )


def make_synthetic_word(word_id: int) -> str:
    """Map an integer to a unique pronounceable word."""
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[index % 5]
        for index, digit in enumerate(str(word_id))
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"x{seed}x{index}"
    return " ".join(words)


def tokens(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n ", "en", None),
    (None, generate_text(1, 40), "en", "web"),
    (None, None, None, None),
    (4, generate_text(2, 60), "de", "books"),
    (4, generate_text(2, 60), "de", "books"),
    (5, generate_text(3, 30), "de", "books"),
    (5, generate_text(4, 30), "de", ""),
    (6, generate_text(2, 60).upper(), "fr", "Éditions"),
    (
        7,
        "ÉCOLE école İ ß \u00a0 \u2003x \U0001f600 \x00 \x0b\x0c\r\n <|endoftext|> it's  'll",
        "fr",
        "web",
    ),
    (8, generate_text(5, 250_000), "en", "web"),
    (9, "z" * 20_000, "en", "web"),
    (-(2**63), "one", "en", "web"),
    (2**63 - 1, "One", "en", "web"),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of English web documents with sequential IDs starting at 0."""
    return create_local_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        COLUMNS,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CLASHING_NAMES`` as map columns, which Spark can neither hash nor compare."""
    extra_columns = (
        create_map(lit(name), lit(1)).alias(name)
        for name in CLASHING_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order. Rows may contain nulls."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
