from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfusion import presets
from riskfusion.functions import dates, geo, labels, numbers, payloads, text
from riskfusion.operators.cleaning import coerce_types, dedupe_first, union_tagged
from riskfusion.session import create_local_dataframe
from tests.helpers import rows


def results(spark, data_type, cases, expression):
    """Evaluate ``expression`` with each key of ``cases`` as column ``x`` and return the results keyed by input."""
    result_rows = (
        create_local_dataframe(spark, [(case,) for case in cases], f"x {data_type}")
        .select(expression)
        .collect()
    )
    return dict(zip(cases, (row[0] for row in result_rows)))


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "double",
            {
                " 1.5\t": 1.5,
                "\xa0-2e3": -2000.0,
                ".5": 0.5,
                "": None,
                "NaN": None,
                "inf": None,
                "1d": None,
            },
        ),
        ("double", {"1,5": None, "--": None, "0x1p3": None, "e": None, None: None}),
        (
            "bigint",
            {
                "3.0": 3,
                " 12 ": 12,
                "1e3": 1000,
                "3.5": None,
                "9007199254740993.0": 9007199254740993,
            },
        ),
        (
            "int",
            {
                "-7": -7,
                "007": 7,
                "2147483648": None,
                "1e30": None,
                "unknown": None,
                "": None,
            },
        ),
        ("boolean", {"TRUE": True, "false": False, "yes": None, "1": None}),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-2-9": None,
                "2024-02-09T00": None,
            },
        ),
        ("array<int>", {"[1, 2]": [1, 2], '["3", "x"]': [3, None], "7": None}),
    ],
)
def test_coerce_types_casts_strings_or_returns_null(spark, kind, cases):
    raw_df = create_local_dataframe(
        spark, [(case, case) for case in cases], "raw string, x string"
    )
    assert dict(coerce_types(raw_df, {"x": kind}).collect()) == cases


def test_date_from_yyyymmdd(spark):
    cases = {
        20240229: date(2024, 2, 29),
        20240231: None,
        20241301: None,
        20240100: None,
        2024061: None,
        -1: None,
    }
    assert results(spark, "int", cases, dates.date_from_yyyymmdd("x")) == cases


def test_parse_date_ignores_case_and_rejects_invalid_dates(spark):
    cases = {
        "5 MARCH 2024": date(2024, 3, 5),
        "31 June 2024": None,
        "1 May 0000": None,
        "5 March 2024 x": None,
    }
    assert (
        results(spark, "string", cases, dates.parse_date("x", "d MMMM yyyy")) == cases
    )


def test_dates_and_timestamps_use_utc(spark):
    cases = {
        datetime(2024, 6, 1, 23, 59, tzinfo=UTC): date(2024, 6, 1),
        datetime(1969, 12, 31, 1, tzinfo=UTC): date(1969, 12, 31),
    }
    assert results(spark, "timestamp", cases, dates.utc_day("x")) == cases
    time_cases = {"01:30": 86400 + 5400, "24:00": None, "12:60": None}
    timestamp = dates.utc_timestamp(F.lit(date(1970, 1, 2)), F.col("x"))
    assert results(spark, "string", time_cases, F.unix_seconds(timestamp)) == time_cases
    assert results(
        spark, "bigint", {2**62: None}, dates.from_epoch_seconds(F.col("x"))
    ) == {2**62: None}


def test_keywords_match_as_literal_substrings(spark):
    cases = {
        "Tirana": True,
        "RED SEA": True,
        "a.b": True,
        "axb": False,
        "Red  Sea": False,
    }
    assert (
        results(
            spark,
            "string",
            cases,
            text.any_column_contains(["x"], ["Iran", "Red Sea", "a.b"]),
        )
        == cases
    )


def test_classify_by_keyword_uses_first_matching_rule(spark):
    cases = {
        "suspicious hijack attack": "Attack",
        "Suspicious hijack": "Hijack",
        "fog": "Warning",
        None: "Warning",
    }
    assert (
        results(
            spark,
            "string",
            cases,
            text.classify_by_keyword("x", presets.ADVISORY_TYPES, "Warning"),
        )
        == cases
    )


def test_split_lines_trims_unicode_whitespace(spark):
    cases = {"\xa0a b\t\r\n \n\N{IDEOGRAPHIC SPACE}c": ["a b", "c"], "": []}
    assert results(spark, "string", cases, text.split_lines("x")) == cases


def test_region_lookup_uses_first_matching_box_with_inclusive_bounds(spark):
    cases = [
        (25.5, 55.75, "hormuz"),
        (27.5, 58.0, "hormuz"),
        (24.0, 52.0, "golfo_persico"),
        (0.0, 0.0, "region_amplia"),
        (None, 56.0, "desconocida"),
        (26.0, float("nan"), "desconocida"),
    ]
    points = create_local_dataframe(
        spark, cases, "lat double, lon double, expected string"
    )
    assert points.filter(
        geo.region_of(presets.NEWS_BOXES, "lat", "lon") == F.col("expected")
    ).count() == len(cases)


def test_label_encoding_requires_exact_match(spark):
    cases = {"BAJO": "BAJO", "ALTO": "ALTO", "alto": None, None: None}
    assert (
        results(spark, "string", cases, labels.decode_label(labels.encode_label("x")))
        == cases
    )


def test_json_parsing_requires_single_complete_object(spark):
    # Synthetic payloads, deliberately malformed for this test.
    cases = {
        '{"a": [[1], [2]]}': [["1"], ["2"]],
        '{"a": [[1], 5, null, [2]], "b": 0}': [["1"], None, None, ["2"]],
        '{"a": [[1], [2]]': None,
        '{"a": [[1]]} trailing': None,
        '{"a": [[1]]}}': None,
        '{"a": [[1]]},"count":1': None,
        '{"a": [[1]]},{"a": [[2]]}': None,
        '{"a": [[1]]},{"_seal": 0}]': None,
        '{"a": [[1]]}]': None,
        "{'a': [[1]]}": None,
        '[{"a": [[1]]}]': None,
        '{"a": "text"}': None,
        "": None,
    }
    assert (
        results(
            spark,
            "string",
            cases,
            payloads.parse_json_records("x", "a", "array<string>"),
        )
        == cases
    )


def test_seeded_samples_match_distribution_and_are_partition_independent(spark):
    sample_cols = [
        numbers.seeded_uniform(["id"], 1, "u"),
        *(numbers.seeded_normal(["id"], 1, name) for name in "ab"),
    ]
    single_partition, multi_partition = (
        np.array(
            rows(spark.range(0, 20000, 1, n_partitions).select("id", *sample_cols))
        )[:, 1:]
        for n_partitions in (1, 5)
    )
    assert (single_partition == multi_partition).all()
    assert single_partition.mean(axis=0) == pytest.approx([0.5, 0, 0], abs=0.03)
    assert np.cov(single_partition.T) == pytest.approx(
        np.diag([1 / 12, 1, 1]), abs=0.04
    )


def test_dedupe_keeps_first_row_per_key(spark):
    df = create_local_dataframe(
        spark,
        [(1, 9, "late"), (1, 2, None), (None, 1, "x")],
        "key int, at int, value string",
    )
    assert rows(dedupe_first(df, ["key"], ["at"])) == [(None, 1, "x"), (1, 2, None)]


def test_union_fills_missing_columns_with_null(spark):
    dfs = {
        "left": create_local_dataframe(spark, [(1,)], "a int"),
        "right": create_local_dataframe(spark, [("x", 2)], "b string, a int"),
    }
    assert rows(union_tagged(dfs, "side")) == [("left", 1, None), ("right", 2, "x")]
