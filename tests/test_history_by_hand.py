"""Test the labelled-history jobs on a few synthetic days against hand-computed expected values."""

from datetime import date, timedelta
from math import log

import pytest

from riskfusion.catalog import discover_jobs
from riskfusion.presets import RISK_LEVELS
from tests.helpers import write_input_file, rows

START = date(2024, 1, 29)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on one area's history. Label codes: digit = risk level, ``?`` = invalid label, space = missing day."""

    def run_job(job_name, labels, **measures):
        days = [
            {
                "area_id": 1,
                "fecha": START + timedelta(offset),
                "nivel_riesgo": "alto" if code == "?" else RISK_LEVELS[int(code)],
            }
            | {measure: values[offset] for measure, values in measures.items()}
            for offset, code in enumerate(labels)
            if code != " "
        ]
        return discover_jobs()[job_name](
            spark, write_input_file(tmp_path, "area_days", days)
        )

    return run_job


def test_shock_features_use_log_fatalities_from_previous_days(run):
    days = run(
        "shock_features",
        "000000000",
        acled_region_fatalities=[1] * 7 + [7, 3],
        acled_region_n_eventos=[1] * 9,
    )
    baseline = log(2) / 2
    (ninth_day,) = rows(
        days,
        "indice_letalidad",
        "letalidad_ma7",
        "shock_letalidad",
        "shock_letalidad_lag1",
    )
    assert ninth_day == pytest.approx(
        (
            2 * baseline,
            10 / 7 * baseline,
            3 * baseline / (9 / 7 * baseline + 1e-6),
            baseline / (baseline + 1e-6),
        )
    )


def test_alert_reasons_use_same_day_raw_measures(run):
    fatalities = [1] * 7 + [8, 0]
    media_counts = [200] * 8 + [201]
    days = run(
        "alert_reasons",
        "000000200",
        acled_region_fatalities=fatalities,
        gdelt_n_eventos=media_counts,
    )
    shock, surge = rows(
        days,
        "fecha",
        "shock_letalidad",
        "is_shock",
        "is_media_surge",
        "was_alto",
        "explanation",
    )
    assert (
        shock[1:5] == pytest.approx((8 / 2.000001, True, False, True))
        and "4.00" in shock[5]
        and " | " in shock[5]
    )
    assert surge[1:5] == (0.0, False, True, False) and "201" in surge[5]


def test_box_plot_stats(run):
    stats = run(
        "feature_box_stats", "111111?", ukmto_n_attacks=[None, 2, 3, 4, 6, 40, 99]
    )
    assert rows(stats)[-1] == ("ukmto_n_attacks", "MEDIO", 6, 2.25, 3.5, 5.5, 0, 6, 1)


def test_anova_uses_only_training_split(run):
    ranking = run(
        "anova_feature_ranking",
        "0" * 8 + "0001112222",
        ukmto_n_incidentes=[0] * 8 + [1, 2, 3, 5, 6, 7] * 2,
    )
    scores = dict(rows(ranking, "feature", "f_score"))
    assert (
        scores["ukmto_n_incidentes"] == pytest.approx((24 / 1) / (4 / 4))
        and scores["gdelt_n_eventos"] is None
    )


def test_source_coverage(run):
    coverage = run("source_coverage", "0? 00", gdelt_n_eventos=[1, 5, 9, 0, None])
    assert rows(coverage.filter("source IN ('flights', 'media')").drop("area_id")) == [
        ("flights", 0, 0.0, None, 366),
        ("media", 2, 2 / 366, date(2024, 1, 30), 336),
    ]


def test_monthly_profiles_average_only_labelled_days(run):
    months = run("monthly_profiles", "2?10", gdelt_n_eventos=[3, 99, None, 1])
    january, february = rows(
        months,
        "month_start",
        "mes_nombre",
        "n_days",
        "gdelt_n_eventos",
        "pct_alto",
        "pct_medio",
    )
    assert january[1:] == pytest.approx(("Ene", 2, log(2), 50, 50))
    assert february[1:] == pytest.approx(("Feb", 1, log(2), 0, 0))


def test_split_summary(run):
    assert rows(run("split_summary", "000112?1202")) == [
        ("test", date(2024, 2, 7), date(2024, 2, 8), 2, 1, 0, 1),
        ("train", START, date(2024, 2, 3), 6, 3, 2, 1),
        ("val", date(2024, 2, 5), date(2024, 2, 6), 2, 0, 1, 1),
    ]


def test_naive_bayes_confusion_matrix_includes_zero_counts(run):
    cells = run(
        "naive_bayes_confusion",
        "   " + "02" * 4 + "20",
        maritime_severidad_max=[0] * 3 + [0, 5] * 5,
    )
    assert cells.count() == 36
    assert rows(
        cells.filter("model = 'gaussian_nb' AND n > 0"),
        "split",
        "actual",
        "predicted",
        "n",
    ) == [
        ("test", "ALTO", "BAJO", 1),
        ("test", "BAJO", "ALTO", 1),
        ("val", "ALTO", "ALTO", 1),
        ("val", "BAJO", "BAJO", 1),
    ]


def test_episodes_end_at_any_gap_and_ended_calm_requires_low_risk_next_day(run):
    episodes = run(
        "escalation_episodes",
        "11220" "1?" "2 " "1",
        acled_region_fatalities=[1, None] * 5,
    )
    assert rows(
        episodes,
        "start_day",
        "n_days",
        "n_alto",
        "first_alto_day",
        "fatalities",
        "ended_calm",
    ) == [
        (START, 4, 2, date(2024, 1, 31), 2, True),
        (date(2024, 2, 3), 1, 0, None, 0, False),
        (date(2024, 2, 5), 1, 1, date(2024, 2, 5), 0, False),
        (date(2024, 2, 7), 1, 0, None, 0, False),
    ]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("feature_correlations", 324),
        ("target_correlations", 17),
        ("feature_summary", 27),
        ("feature_audit", 36),
    ],
)
def test_empty_history_returns_rows_for_every_feature(run, name, n_rows):
    assert len(rows(run(name, ""))) == n_rows
