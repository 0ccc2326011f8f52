"""Join a narrow table to documents without shuffling most unmatched texts, using only the DataFrame API.

Once the table is too large to broadcast, a regular join shuffles every text. Its join keys still fit in a
Bloom filter of bounded size, so only the texts that pass the filter are shuffled. All bits of a key fall in
one 64-bit word (Putze, Sanders and Singler, 2007), so the filter is a table and a probe is a single lookup.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from kinfold.llm.frames import temp_column_name
from kinfold.operators import joins

# These tuning parameters do not affect results. Maximum filter size in 24-byte rows (48 MB in total).
FILTER_WORDS = 1 << 21
# The false positive rate is 1 in 200 at the target load and 1 in 3 at the maximum, above which the filter is skipped.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 24


def bloom_join(
    docs: DataFrame, table: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``docs`` to a ``table`` that matches only some of them; ``how`` is inner, left, semi or anti.

    ``join_key`` identifies a document, so there is no key skew. Null keys never match. If the table is too
    large to broadcast, left and anti joins scan ``docs`` twice.
    """
    table, size_bytes = joins.estimate_table_size(table)
    if size_bytes <= joins.BROADCAST_BYTES:
        return docs.join(broadcast(table), join_key, how)
    n_keys = table.count()
    if n_keys > MAX_KEYS_PER_WORD * FILTER_WORDS:
        return docs.join(table.hint("merge"), join_key, how)
    candidates, unmatched = split_by_bloom_filter(
        docs, table, join_key, min(math.ceil(n_keys / KEYS_PER_WORD), FILTER_WORDS)
    )
    joined = candidates.join(table.hint("merge"), join_key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def split_by_bloom_filter(
    docs: DataFrame, table: DataFrame, join_key: str, words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose key may be in ``table`` and rows whose key definitely is not.

    ``words`` is the size of the Bloom filter in 64-bit words.
    """
    key_hash = xxhash64(col(join_key).cast(table.schema[join_key].dataType))
    word_index = pmod(key_hash, lit(words))
    bits = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("bigint"), bit) for bit in bits),
    )

    index_col = temp_column_name()
    word_col = temp_column_name()
    bloom_filter = table.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(word_col)
    )
    probed = docs.join(broadcast(bloom_filter), word_index == col(index_col), "left")
    might_match = col(word_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(index_col, word_col), probed.filter(
        ~might_match
    ).drop(index_col, word_col)
