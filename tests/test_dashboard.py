from datetime import date

import pytest

from riskfusion.plans.explore.dashboard import (
    query_dashboard_counts,
    dashboard_filter_counts,
)
from riskfusion.schemas import TABLES
from tests.helpers import write_input_file, rows


def test_filtered_queries_read_precomputed_counts(spark, tmp_path):
    def query_counts(*group_by, **filters):
        return rows(
            query_dashboard_counts(spark, output_dir, group_by, **filters),
            *group_by,
            "n_records",
            "n_days",
            "first_day",
            "last_day"
        )

    feeds_dir = tmp_path / "feeds"
    output_dir = str(tmp_path / "out")
    first_day = date(2023, 12, 31)
    last_day = date(2024, 1, 2)
    for table in TABLES:
        input_dir = write_input_file(feeds_dir, table, [])
    assert dashboard_filter_counts(spark, input_dir, output_dir).isEmpty()
    assert query_counts() == query_counts("region", category="fire") == []

    bounds = {"lat_min": 0.0, "lat_max": 1.0, "lon_min": 0.0, "lon_max": 1.0}
    write_input_file(
        feeds_dir, "watch_boxes", [{"region": "bay", "priority": 1} | bounds]
    )
    incidents = [
        (first_day, "fire", 1.0),
        (first_day, "fire", 1.0),
        (last_day, None, 0.5),
        (last_day, "fire", 9.0),
        (last_day, "fire", None),
    ]
    write_input_file(
        feeds_dir,
        "maritime_incidents",
        [
            {"fecha": day, "tipo": category, "lat": coord, "lon": coord}
            for day, category, coord in incidents
        ],
    )
    write_input_file(
        feeds_dir,
        "media_events",
        [{"global_event_id": 1, "date_added": 1, "event_day": 20240231}],
    )
    dashboard_filter_counts(spark, input_dir, output_dir)

    assert query_counts() == [(6, 2, first_day, last_day)]
    assert query_counts(category=None) == [(2, 1, last_day, last_day)]
    assert query_counts(source="media", fecha=None) == [(1, 0, None, None)]
    assert query_counts("region", category="fire") == [
        ("bay", 2, 1, first_day, first_day),
        ("desconocida", 1, 1, last_day, last_day),
        ("region_amplia", 1, 1, last_day, last_day),
    ]
    with pytest.raises(ValueError, match="country"):
        query_counts(country="Oman")
