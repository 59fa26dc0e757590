"""Left joins against a key-value lookup table, with support for large tables and skewed keys."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 << 20
ESTIMATED_ROW_BYTES = 96


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


class Lookup:
    """A lookup table with one ``value`` per ``key``. The input should be cheap to read twice.

    Its size is estimated up front, adding ``extra_bytes`` per row for variable-width data, and it is broadcast only if
    it fits within ``BROADCAST_BYTES``.
    """

    def __init__(self, table: DataFrame, extra_bytes: Column | int = 0) -> None:
        self._table = table
        self.is_small = (
            table.agg(F.sum(F.lit(extra_bytes) + ESTIMATED_ROW_BYTES)).first()[0] or 0
        ) <= BROADCAST_BYTES

    def attach(
        self, rows: DataFrame, key: Column, output_col: str, spread_by: Column | None
    ) -> DataFrame:
        """Add the lookup value for each row's ``key`` as ``output_col``, or null if there is no match.

        If the table is not broadcast, the join is salted by ``spread_by`` to spread each key across partitions, and
        each value is replicated only for the salts that its key uses. Pass None to skip salting if no key can be hot.
        """
        key_col = make_temp_column_name()
        salt_col = make_temp_column_name()
        keyed_df = rows.withColumn(key_col, key).drop(output_col)
        lookup_df = self._table.select(
            F.col("key").alias(key_col), F.col("value").alias(output_col)
        )
        if self.is_small or spread_by is None:
            return keyed_df.join(
                F.broadcast(lookup_df) if self.is_small else lookup_df, key_col, "left"
            ).drop(key_col)
        n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_df = keyed_df.withColumn(
            salt_col, F.pmod(F.xxhash64(spread_by), F.lit(n_salts))
        )
        salted_lookup_df = (
            salted_df.select(key_col, salt_col).distinct().join(lookup_df, key_col)
        )
        return salted_df.join(salted_lookup_df, [key_col, salt_col], "left").drop(
            key_col, salt_col
        )
