"""Test counts, pivots, rankings and correlations on small synthetic datasets against hand-computed results."""

from datetime import date
from math import log, sqrt

from pytest import approx

from riskfusion.operators import correlation
from riskfusion.plans.explore import feeds, history
from riskfusion.plans.models.naive_bayes import misclassified_days
from riskfusion.presets import CORRELATED_FEATURES
from riskfusion.session import create_local_dataframe
from tests.helpers import write_input_file, rows

DAY = date(2024, 1, 1)
NAN = float("nan")


def write_input_tables(input_dir, **tables):
    for table in (
        "conflict_events",
        "media_events",
        "flight_responses",
        "maritime_incidents",
    ):
        write_input_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def days(input_dir, **columns):
    """Write an area_days input table for one area, with consecutive dates starting on 2024-01-01."""
    records = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return write_input_file(
        input_dir,
        "area_days",
        [
            {"area_id": 1, "fecha": date(2024, 1, n)} | r
            for n, r in enumerate(records, 1)
        ],
    )


def test_category_counts_match_exactly_and_break_ties_by_code_point(spark, tmp_path):
    countries = [
        "Yemen",
        "Yemen",
        "",
        "Iran",
        "Iran ",
        "Oman",
        "iran",
        "Ägypten",
        "Ａ",
        "😀",
        None,
        None,
        None,
    ]
    conflict_events = [
        {"event_id_cnty": "same", "event_date": DAY, "country": country}
        for country in countries
    ]
    boundary_event = {
        "event_id_cnty": "edge",
        "event_date": date(2023, 12, 31),
        "latitude": 25.0,
        "longitude": 58.0,
    }
    media_rows = [(1, 2, 4), (1, 1, 3), (2, 5, 3), (3, 5, None)]
    inputs = write_input_tables(
        tmp_path,
        conflict_events=[
            *conflict_events,
            boundary_event | {"event_type": "Riots"},
            boundary_event | {"actor1": "Crew"},
        ],
        media_events=[
            dict(zip(("global_event_id", "date_added", "quad_class"), row))
            for row in media_rows
        ],
        maritime_incidents=[
            {"fecha": DAY, "severidad": severity} for severity in (2, 10)
        ],
    )
    top_countries = [
        ("conflict", "country", rank, name, 1 + (rank == 1))
        for rank, name in enumerate(countries[1:9], 1)
    ]
    assert rows(
        feeds.source_category_counts(spark, inputs),
        "dataset",
        "field",
        "rank",
        "category",
        "n",
    ) == [
        *top_countries,
        ("conflict", "event_type", 1, "Riots", 1),
        ("conflict_focus", "actor1", 1, "Crew", 1),
        ("conflict_focus", "event_type", 1, "Riots", 1),
        ("conflict_focus", "month", 1, "2023-12", 1),
        ("incidents", "severidad", 1, "10", 1),
        ("incidents", "severidad", 2, "2", 1),
        ("media", "quad_class", 1, "3", 2),
    ]


def test_measure_summary_handles_zero_one_and_multiple_values(spark, tmp_path):
    fields = ("global_event_id", "date_added", "goldstein_scale", "avg_tone")
    media_rows = [
        (1, 1, -4.0, NAN),
        (1, 2, 9.0, 9.0),
        (2, 1, 0.0, 2.5),
        (3, 1, 4.0, None),
        (4, 1, NAN, None),
    ]
    incidents = [{"fecha": DAY, "severidad": severity} for severity in (1, 1, 4, None)]
    inputs = write_input_tables(
        tmp_path,
        media_events=[dict(zip(fields, row)) for row in media_rows],
        maritime_incidents=incidents,
    )
    assert rows(feeds.source_measure_summary(spark, inputs)) == [
        ("flights", "baro_altitude", 0, 0, None, None, None, None),
        ("flights", "velocity", 0, 0, None, None, None, None),
        ("incidents", "severidad", 4, 3, 2.0, approx(sqrt(3)), 1.0, 4.0),
        ("media", "avg_tone", 4, 1, 2.5, None, 2.5, 2.5),
        ("media", "goldstein_scale", 4, 3, 0.0, approx(4.0), -4.0, 4.0),
    ]


def test_regions_rank_by_mean_severity_with_nulls_last(spark, tmp_path):
    incidents = [
        ("b", 5),
        ("b", 1),
        ("b", None),
        ("B", 3),
        ("a", None),
        ("b ", 4),
        ("b ", 4),
        ("b ", 5),
        (None, 5),
    ]
    inputs = write_input_file(
        tmp_path,
        "maritime_incidents",
        [{"fecha": DAY, "region": r, "severidad": s} for r, s in incidents],
    )
    ranked = rows(
        feeds.incident_severity_by_region(spark, inputs),
        "rank",
        "region",
        "n_incidents",
        "mean_severity",
    )
    assert ranked == [
        (1, "b ", 3, approx(13 / 3)),
        (2, "B", 1, 3.0),
        (3, "b", 3, 3.0),
        (4, "a", 1, None),
    ]


def test_violent_events_by_day_requires_exact_event_type_match(spark, tmp_path):
    events = {
        date(2023, 5, 5): ["Battles", "Battles", "Violence against civilians", "Riots"],
        date(2024, 1, 1): ["battles", "Battles ", None],
        date(2024, 1, 2): ["Explosions/Remote violence"],
    }
    records = [
        {"event_id_cnty": "x", "event_date": day, "event_type": event_type}
        for day in events
        for event_type in events[day]
    ]
    result_df = feeds.violent_events_by_day(
        spark, write_input_file(tmp_path, "conflict_events", records)
    )
    assert rows(result_df) == [(date(2023, 5, 5), 0, 2, 1), (date(2024, 1, 2), 1, 0, 0)]


def test_advisory_month_types_returns_one_row_per_configured_month(spark, tmp_path):
    def make_page_body(*advisories):
        return "\n".join(
            f"UKMTO INCIDENT {number} 31/02/2024 10:00 {name}"
            for number, name in advisories
        )

    month_bodies = [
        (
            "March",
            make_page_body(
                (1, "Suspicious attack"), (2, "Hijack"), ("2/2", "Hijack"), (3, "Fire")
            ),
        ),
        ("November", make_page_body((1, "Attack"), (4, "Suspicious skiff"))),
        *(
            (month, make_page_body((number, "Attack")))
            for number, month in enumerate(["December", "march", None], 5)
        ),
    ]
    pages = [
        {"doc_id": i, "source_label": "s", "mes": month, "body": body}
        for i, (month, body) in enumerate(month_bodies)
    ]
    result = rows(
        feeds.advisory_month_types(
            spark, write_input_file(tmp_path, "advisory_pages", pages)
        )
    )
    assert [row[0] for row in result] == list(range(1, 12)) and result[0] == (
        1,
        "January",
        0,
        0,
        0,
        0,
        0,
    )
    assert [row for row in result if row[2]] == [
        (3, "March", 3, 1, 1, 0, 1),
        (11, "November", 1, 0, 0, 1, 0),
    ]


def test_mean_risk_aggregates_across_years_and_leaves_empty_cells_null(spark, tmp_path):
    mondays = {
        DAY: "ALTO",
        date(2023, 1, 2): "MEDIO",
        date(2024, 1, 8): "alto",
        date(2024, 1, 15): None,
    }
    levels = mondays | {date(2024, 12, 1): "BAJO"}
    inputs = write_input_file(
        tmp_path,
        "area_days",
        [{"area_id": 1, "fecha": day, "nivel_riesgo": levels[day]} for day in levels],
    )
    result = rows(history.risk_by_weekday_month(spark, inputs))
    assert result[0] == (0, "Lun", 1.5, *[None] * 11) and result[6] == (
        6,
        "Dom",
        *[None] * 11,
        0.0,
    )
    assert result[1:6] == [
        (n, name, *[None] * 12)
        for n, name in enumerate(["Mar", "Mie", "Jue", "Vie", "Sab"], 1)
    ]


def test_features_rank_by_signed_correlation_with_constants_last(spark, tmp_path):
    inputs = days(
        tmp_path,
        nivel_riesgo=["BAJO", "MEDIO", "ALTO", None],
        ukmto_n_attacks=[None, 1, 2, 50],
        gdelt_n_eventos=[10, 13, 16, 0],
        opensky_n_vuelos=[0, 2, 1, 7],
        gdelt_goldstein_min=[NAN, -1.0, -2.0, 3.0],
        gdelt_n_mentions=[4, 4, 4, 9],
    )
    non_constant = {
        "gdelt_n_eventos": 1,
        "ukmto_n_attacks": 1,
        "opensky_n_vuelos": 0.5,
        "gdelt_goldstein_min": -1,
    }
    expected = non_constant | dict.fromkeys(
        sorted(set(CORRELATED_FEATURES) - set(non_constant))
    )
    ranked = rows(history.target_correlations(spark, inputs), "rank", "feature", "r")
    assert ranked == [
        (rank, feature, approx(r))
        for rank, (feature, r) in enumerate(expected.items(), 1)
    ]


def test_collinear_pairs_require_strong_positive_correlation(spark):
    # Against z = 0, 1, 2, near has r = 4 / sqrt(2 * 26 / 3) = 0.961 and far has r = 1 / sqrt(2 * 2 / 3) = 0.866.
    columns = {
        "z": [0, 1, 2],
        "near": [0, 1, 4],
        "far": [0, 1, 1],
        "opposite": [2, 1, 0],
        "constant": [5, 5, 5],
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} int" for name in columns)
    )
    pairs_df = correlation.find_collinear_pairs(
        correlation.compute_correlation_matrix(df, list(columns))
    )
    assert rows(pairs_df) == [("near", "z", approx(4 / sqrt(52 / 3)))]


def test_misclassified_days_returns_only_validation_set_errors(spark, tmp_path):
    # In the six training days, high severity predicts ALTO and high news volume BAJO. Days 8 and 10 break this pattern.
    inputs = days(
        tmp_path,
        nivel_riesgo=[
            "BAJO",
            "ALTO",
            "ALTO",
            "BAJO",
            "BAJO",
            "ALTO",
            "ALTO",
            "MEDIO",
            "BAJO",
            "BAJO",
        ],
        maritime_severidad_max=[None, 5, 5, None, None, 5, 5, None, None, 5],
        gdelt_n_eventos=[9, 0, 0, 9, 9, 0, 0, 9, 9, 0],
    )
    assert rows(misclassified_days(spark, inputs)) == [
        (1, date(2024, 1, 8), "MEDIO", "BAJO", approx(log(10)), 0, 0, 0)
    ]
