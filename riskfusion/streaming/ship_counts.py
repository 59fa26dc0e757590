"""Exact daily counts of distinct ships, updated incrementally per batch.

Each message yields up to four facts for its day: the message itself, and that its ship was present, a tanker or anchored.
Facts are deduplicated and stored with the ID of the first batch that produced them. A batch's new facts are therefore
exactly its increment to the counts, even for late data, and earlier messages are never recounted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfusion.functions.dates import utc_day
from riskfusion.operators.splits import get_distinct_dates
from riskfusion.presets import ANCHORED_STATUS, TANKER_SHIP_TYPE
from riskfusion.sources.stores import EventStore, Snapshot
from riskfusion.storage import cached

COUNT_COLUMNS = {
    "ais_n_buques": "ship",
    "ais_n_tanqueros": "tanker",
    "ais_n_fondead": "anchored",
}


class ShipCounts:
    """Daily ship counts stored in the folder ``table``, backed by the fact table in the folder ``facts``.

    Each daily row also stores the sum and count used for its mean speed, and the last ``batch`` that updated it.
    """

    def __init__(self, spark: SparkSession, table: str, facts: str) -> None:
        schema = StructType.fromDDL("fact string, fecha date, kind string, sog double")
        self._table = Snapshot(spark, table)
        self._facts = EventStore(spark, facts, schema, "fact", F.col("fecha"))
        if self._table.read() is None:
            self._table.replace(_aggregate_daily_totals(_as_days(self._facts.read())))

    def read(self) -> DataFrame:
        return self._table.read().select("fecha", *COUNT_COLUMNS, "ais_vel_promedio")

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Add a batch of decoded messages to the counts. Batch IDs must increase; replaying a batch is a no-op."""
        with cached(_extract_facts(messages)) as facts:
            self._facts.append_new(facts, ["sog"], batch_id, get_distinct_dates(facts))
        daily_totals = self._table.read()
        if daily_totals.filter(F.col("batch") >= batch_id).isEmpty():
            increments = _as_days(self._facts.of_generation(batch_id))
            self._table.replace(
                _aggregate_daily_totals(
                    daily_totals.unionByName(increments, allowMissingColumns=True)
                )
            )


def _extract_facts(messages: DataFrame) -> DataFrame:
    def make_fact(kind: str, subject: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), subject.alias("subject"))

    ship_id = F.col("mmsi")
    fact_structs = F.array(
        make_fact("message", F.col("message_id")),
        make_fact("ship", ship_id),
        make_fact("tanker", F.when(F.col("ship_type") == TANKER_SHIP_TYPE, ship_id)),
        make_fact("anchored", F.when(F.col("nav_status") == ANCHORED_STATUS, ship_id)),
    )
    facts = messages.select(
        utc_day("received_at").alias("fecha"), F.inline(fact_structs), "sog"
    ).dropna(subset="subject")
    select_exprs = (
        "concat_ws(' ', fecha, kind, subject) AS fact",
        "fecha",
        "kind",
        "if(kind = 'message', sog, NULL) AS sog",
    )
    return facts.selectExpr(*select_exprs).distinct()


def _as_days(facts: DataFrame) -> DataFrame:
    """Convert each stored fact to an increment to its day's totals."""
    count_exprs = (
        f"bigint(kind = '{kind}') AS {name}" for name, kind in COUNT_COLUMNS.items()
    )
    speed_exprs = ("sog AS speed_total", "bigint(sog IS NOT NULL) AS n_speeds")
    return facts.selectExpr("fecha", *count_exprs, *speed_exprs, "generation AS batch")


def _aggregate_daily_totals(parts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "speed_total", "n_speeds")
    )
    daily_totals = parts.groupBy("fecha").agg(*sum_exprs, F.max("batch").alias("batch"))
    return daily_totals.withColumn(
        "ais_vel_promedio", F.try_divide("speed_total", "n_speeds")
    )
