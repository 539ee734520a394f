"""Column expressions and row handling that the corpus operators share. Only built-in functions are used."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    crc32,
    inline,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text() -> Column:
    """The document's text, empty for null."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """The text for Python tasks, with any bytes that are not UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text())


def ascii_lower(value: Column) -> Column:
    """Lower-case A to Z and nothing else. For pure ASCII ``lower`` does the same much faster."""
    only_a_to_z = translate(value, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(value) == octet_length(value), lower(value)).otherwise(
        only_a_to_z
    )


def word_count() -> Column:
    """The number of runs of characters other than ASCII white space."""
    return regexp_count(text(), lit(WORD)).cast("long")


def is_held_out(modulus: int, remainder: int = 2) -> Column:
    """A stable share of one in ``modulus`` documents, by the CRC-32 of the id's digits. Never a null id."""
    return (crc32(col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def identity(*also: str) -> Column:
    """A narrow join key for a row even if its id is null or repeated. It sorts by id, nulls last."""
    content = xxhash64(text(), *also).alias("content")
    return struct(isnull("doc_id").alias("no_id"), "doc_id", content).alias("identity")


def select_rows_by_key(docs: DataFrame, picks: DataFrame, key: Column) -> DataFrame:
    """For each ``identity`` in ``picks``, ``n_copies`` of one row whose ``key`` equals it, with all its columns."""
    rows = docs.select(key.alias("identity"), struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    return rows.join(picks, "identity").select(
        inline(array_repeat("row", col("n_copies").cast("int")))
    )
