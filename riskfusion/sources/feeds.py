"""Source feeds as flat, typed DataFrames for the rollups and reports."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskfusion.functions.geo import within_box
from riskfusion.presets import BoundingBox
from riskfusion.session import repartition_for_parallelism
from riskfusion.sources import advisories, flights, hotspots, media, vessels
from riskfusion.sources.tables import Inputs, read_table


class Feeds:
    """Lazy DataFrames over the input tables. A table is only opened when its feed is accessed."""

    def __init__(self, spark: SparkSession, inputs: Inputs) -> None:
        self.spark = spark
        self.inputs = inputs

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.inputs, name)

    @cached_property
    def conflict(self) -> DataFrame:
        """All stored conflict events, including duplicates."""
        return self.table("conflict_events")

    def conflict_within(self, box: BoundingBox) -> DataFrame:
        """Read the conflict events inside a bounding box, pushing the filter down to the scan."""
        return read_table(self.spark, self.inputs, "conflict_events", within_box(box))

    @cached_property
    def media(self) -> DataFrame:
        """Deduplicated news events, keeping the earliest version of each."""
        return media.deduplicate_events(self.table("media_events"))

    @cached_property
    def flights(self) -> DataFrame:
        """All aircraft observations, including duplicates."""
        return flights.flatten_states(self.table("flight_responses"))

    @cached_property
    def incidents(self) -> DataFrame:
        """All rows of the manually curated incident list."""
        return self.table("maritime_incidents")

    @cached_property
    def advisories(self) -> DataFrame:
        """All rows of the advisory archive, including updates and duplicates."""
        return advisories.extract_archive_rows(self.table("advisory_pages"))

    @cached_property
    def vessels(self) -> DataFrame:
        """Deduplicated ship position and identity messages. Spark shuffles only the columns that a query uses."""
        return self._delivered_messages.dropDuplicates(["message_id"])

    @cached_property
    def whole_vessel_messages(self) -> DataFrame:
        """Like ``vessels``, for queries on string columns. Duplicates are exact, so a hash aggregate replaces a sort."""
        return self._delivered_messages.distinct()

    @cached_property
    def _delivered_messages(self) -> DataFrame:
        return vessels.decode_vessels(
            repartition_for_parallelism(self.table("vessel_messages"))
        )

    @cached_property
    def hotspots(self) -> DataFrame:
        """All thermal hotspot detections from both sensors, including duplicates."""
        return hotspots.parse_detections(self.table("hotspot_files"))
