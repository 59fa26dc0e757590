"""Coordinate checks against bounding boxes that are known when the query plan is built."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskfusion.functions.text import first_match
from riskfusion.presets import OUTSIDE_REGION, UNKNOWN_REGION, BoundingBox


def within_box(
    box: BoundingBox | Column, lat: str = "latitude", lon: str = "longitude"
) -> Column:
    """Check whether the point is inside the bounding box, bounds inclusive. A null coordinate compares as null.

    ``box`` is a constant or a struct column with the same four fields.
    """
    return F.col(lat).between(box.lat_min, box.lat_max) & F.col(lon).between(
        box.lon_min, box.lon_max
    )


def region_of(boxes: Mapping[str, BoundingBox], lat: str, lon: str) -> Column:
    """Return the first matching box's name, ``UNKNOWN_REGION`` for null or NaN coordinates, else ``OUTSIDE_REGION``."""
    cases = [(within_box(box, lat, lon), name) for name, box in boxes.items()]
    is_missing = F.isnull(lat) | F.isnull(lon) | F.isnan(lat) | F.isnan(lon)
    return first_match([*cases, (is_missing, UNKNOWN_REGION)], OUTSIDE_REGION)
