"""DataFrame helpers shared by the corpus operators, for text access, row keys and result columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfusion.operators.lookup import make_temp_column_name


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Build a document key that handles null or duplicate ids. It sorts by id, nulls last, then by text hash."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once per row."""
    temp_col = make_temp_column_name()
    with_struct = df.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def select_rows_by_key(docs: DataFrame, key: Column, selection: DataFrame) -> DataFrame:
    """Join each row of ``selection`` to one row of ``docs`` on ``key``, adding the selection's other columns.

    The documents are shuffled once: keys are deduplicated before and after the shuffle, and the join reuses its
    partitioning. Spark only reuses it for a flat key, so the join key is a 128-bit digest of the key's JSON.
    """

    def hash_key(struct_key: Column) -> Column:
        return F.unhex(F.left(F.sha2(F.to_json(struct_key), 256), F.lit(32)))

    join_key = make_temp_column_name()
    payload_col = make_temp_column_name()
    deduplicated = docs.withColumn(join_key, hash_key(key)).dropDuplicates([join_key])
    keyed_selection = selection.select(
        hash_key(F.col("key")).alias(join_key),
        F.struct(*selection.drop("key").columns).alias(payload_col),
    )
    return with_fields(
        deduplicated.join(keyed_selection, join_key), F.col(payload_col)
    ).drop(join_key, payload_col)
