"""Detect documents that contain an exact or near-exact match of an evaluation benchmark item.

Benchmark items are indexed by SimHash and broadcast. Each task slides item-sized windows over the
full text of its documents, so the corpus is read once and never shuffled. A benchmark that is too
large to broadcast is split into pages, each of which requires its own pass over the corpus.
"""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from prefspark.llm.documents import identity, valid_utf8_text
from prefspark.llm.simhash import MatchSettings, index_items, tokenize_words
from prefspark.llm.tasks import prepare_for_python_udf, apply_text_udf
from prefspark.session import share
from prefspark.sources.scratch import materialize

# Memory budget for one page's index, and the estimated index size per byte of item text.
PAGE_BYTES = 96 << 20
INDEX_BYTES_PER_TEXT_BYTE = 8

_MATCHES = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "distance": pa.int32(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
    )
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``matches`` against the benchmark items (``item_id``, ``text``).

    Each match describes the best window for an item: its ``similarity``, Hamming ``distance``, and
    position (``first_word``, ``n_words``). Matching ignores case, whitespace and ASCII punctuation.
    Items shorter than one shingle must appear in full. Documents and items that are null or have no
    words never match, and duplicate items are counted once.
    """
    return _with_matches(docs.select("doc_id", "text"), benchmark, settings).select(
        "row.doc_id", "matches"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, preserving all columns."""
    return (
        _with_matches(docs, benchmark, settings)
        .where(size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    docs = prepare_for_python_udf(docs)
    *earlier_pages, last_page = _paginate_benchmark(benchmark, settings)
    page_matches = [
        _materialize_page_matches(docs, page, settings) for page in earlier_pages
    ]
    matches = _matches_column(_broadcast_index(last_page, settings))
    rows = docs.select(struct("*").alias("row"), identity(), matches.alias("matches"))
    if page_matches:
        earlier_matches = (
            reduce(DataFrame.union, page_matches)
            .groupBy("identity")
            .agg(flatten(collect_set("found")).alias("more"))
        )
        all_matches = coalesce(concat("matches", "more"), "matches")
        rows = rows.join(earlier_matches, "identity", "left").withColumn(
            "matches", all_matches
        )
    return rows.select("row", sort_array("matches").alias("matches"))


def _paginate_benchmark(
    benchmark: DataFrame, settings: MatchSettings
) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text().alias("text")
    ).distinct()
    item_overhead_bytes = 4 * sum(
        len(settings.flips(mask)) for _, mask in settings.blocks()
    )
    index_bytes = F.sum(
        item_overhead_bytes
        + INDEX_BYTES_PER_TEXT_BYTE * octet_length("text").cast("long")
    )
    n_pages = math.ceil((items.agg(index_bytes).first()[0] or 1) / PAGE_BYTES)
    return [
        items.where(pmod(xxhash64("item_id", "text"), lit(n_pages)) == page)
        for page in range(n_pages)
    ]


def _broadcast_index(page: DataFrame, settings: MatchSettings) -> Broadcast:
    item_ids, texts = (column.combine_chunks() for column in page.toArrow().columns)
    return share(
        page.sparkSession, index_items(item_ids, texts, settings) if len(texts) else []
    )


def _materialize_page_matches(
    docs: DataFrame, page: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Materialize one page's matches in a single pass, then destroy its broadcast index to free executor memory."""
    index = _broadcast_index(page, settings)
    matches = materialize(
        docs.select(identity(), _matches_column(index).alias("found")).where(
            size("found") > 0
        )
    )
    index.destroy()
    return matches


def _matches_column(indexes: Broadcast) -> Column:
    def find_matches(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        matches = [[] for _ in range(len(texts))]
        for index in indexes.value:
            for position, match in index.search(words):
                matches[position].append(match)
        return pa.array(matches, _MATCHES)

    return apply_text_udf(find_matches, from_arrow_type(_MATCHES).simpleString())
