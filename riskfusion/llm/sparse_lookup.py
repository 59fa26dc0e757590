"""Left join of wide rows to a lookup table that few of them match, avoiding a shuffle of the unmatched rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.operators.lookup import Lookup, make_temp_column_name
from riskfusion.storage import store

# Each Bloom filter block is a 4 KB Spark bitmap, so the whole filter is at most 64 MB.
BLOCK_BITS = 1 << 15
MAX_BLOCKS = 1 << 14
BITS_PER_KEY = 12
N_PROBES = 4
# Hot key threshold. Fewer than 10,000 keys can each exceed this fraction of the rows.
HOT_SHARE = 1e-4


def join_sparse_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    output_col: str,
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Look up ``key`` in the materialized ``table`` and add its ``value`` as ``output_col``, or null if unmatched.

    A table that ``Lookup`` considers small is broadcast. Otherwise, only keys whose ``n_rows`` exceeds ``HOT_SHARE``
    of the total are broadcast, so hot keys are never shuffled. A Bloom filter on the remaining keys selects the rows
    to shuffle. All strategies return the same values, even if ``n_rows`` is inaccurate.
    """
    if (lookup := Lookup(table, extra_bytes)).is_small:
        return lookup.attach(rows, key, output_col, spread_by=None)
    is_hot = F.col("n_rows") > HOT_SHARE * (table.agg(F.sum("n_rows")).first()[0] or 0)
    hot = table.filter(is_hot)
    cold = table.filter(~is_hot)
    flag_col = make_temp_column_name()
    flagged = flag_possible_matches(
        Lookup(hot, extra_bytes).attach(rows, key, output_col, spread_by=None),
        key,
        cold,
        flag_col,
    )
    needs_shuffle = F.col(flag_col) & F.col(output_col).isNull()
    joined = Lookup(cold, extra_bytes).attach(
        flagged.filter(needs_shuffle), key, output_col, spread_by=None
    )
    return flagged.filter(~needs_shuffle).drop(flag_col).union(joined.drop(flag_col))


def flag_possible_matches(
    rows: DataFrame, key: Column, table: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that tests each row's ``key`` against a Bloom filter of the keys in ``table``.

    Both keys must have the same type. There are no false negatives, and the false positive rate is under 1%. That
    rate rises beyond 45 million keys, where the filter reaches its maximum size.
    """
    n_blocks = min(table.count() * BITS_PER_KEY // BLOCK_BITS + 1, MAX_BLOCKS)
    block_col = make_temp_column_name()
    bitmap_col = make_temp_column_name()

    def hash_to_block(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(n_blocks))

    def hash_to_bits(value: Column) -> list[Column]:
        return [
            F.pmod(F.xxhash64(value, F.lit(probe)), F.lit(BLOCK_BITS)).cast("int")
            for probe in range(N_PROBES)
        ]

    def is_set(bit: Column) -> Column:
        byte = F.conv(
            F.hex(F.substring(bitmap_col, F.shiftright(bit, 3) + 1, 1)), 16, 10
        ).cast("int")
        return F.getbit(byte, bit % 8) == 1

    # Repartition the keys by block first; otherwise every task would shuffle a partial bitmap for every block.
    partitioned = table.select(
        hash_to_block(F.col("key")).alias(block_col), "key"
    ).repartition(block_col)
    bits = partitioned.select(
        block_col, F.explode(F.array(*hash_to_bits(F.col("key")))).alias("bit")
    )
    bitmaps = store(
        bits.groupBy(block_col).agg(F.bitmap_construct_agg("bit").alias(bitmap_col))
    )
    joined = rows.withColumn(block_col, hash_to_block(key)).join(
        F.broadcast(bitmaps), block_col, "left"
    )
    all_set = reduce(
        operator.and_, map(is_set, hash_to_bits(key)), F.col(bitmap_col).isNotNull()
    )
    return joined.withColumn(output_col, all_set).drop(block_col, bitmap_col)
