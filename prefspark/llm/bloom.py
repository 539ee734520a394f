"""Bloom filter that drops most non-matching rows before a join shuffles them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, lit, pmod, xxhash64

from prefspark.operators.sizing import fits_broadcast_threshold

# Cap the filter at 32 MB. Above MAX_KEYS_PER_WORD, false positives would let most rows through.
MAX_WORDS = 1 << 22
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 32


def bloom_prefilter(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose ``join_key`` may be in the materialized ``lookup_df``, using a size-capped Bloom filter.

    All matching rows are kept, along with some false positives. ``df`` is returned unchanged if
    ``lookup_df`` is small enough to broadcast or too large for the filter.
    """
    if (
        fits_broadcast_threshold(lookup_df)
        or (n_keys := lookup_df.count()) > MAX_WORDS * MAX_KEYS_PER_WORD
    ):
        return df
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = pmod(xxhash64(join_key), lit(n_words))
    # shiftleft uses only the low six bits of the shift amount, so this selects three bits of the word.
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, shiftright(hash({join_key}), {shift}))"
            for shift in (0, 6, 12)
        )
    )
    word_indices, word_values = (
        lookup_df.groupBy(word_index).agg(bit_or(bitmask)).toArrow().columns
    )
    bitset = np.zeros(n_words, dtype=np.int64)
    bitset[word_indices.to_numpy()] = word_values.to_numpy()
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    @arrow_udf("long")
    def get_filter_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_bitset.value[indices.to_numpy()])

    return df.filter(get_filter_words(word_index).bitwiseAND(bitmask) == bitmask)
