"""Tests for parsing the three advisory layouts. All page texts are synthetic."""

from datetime import date

from riskfusion.plans.ingest.advisories import advisory_report_ingest
from riskfusion.sources import advisories
from tests.helpers import make_input_table, rows


def pages(spark, *bodies):
    records = [
        {"doc_id": doc_id, "source_label": f"s{doc_id}", "body": body}
        for doc_id, body in enumerate(bodies)
    ]
    return make_input_table(spark, "advisory_pages", records)


def test_extracts_archive_rows(spark):
    lines = [
        "Menu",
        "",
        "\xa0UKMTO  INCIDENT\t007 05/03/2024 10:30 ATTACK $1 near\rport \r",
        "UKMTO INCIDENT 007/2 31/02/2024 25:61 update",
        "UKMTO INCIDENT 007/B 05/03/2024 10:30 x",
        "ukmto incident 008 05/03/2024 10:30 lower case",
        "UKMTO INCIDENT 009 05/03/2024 10:30 ",
        "See UKMTO INCIDENT 010 05/03/2024 10:30 x",
    ]
    archive_df = advisories.extract_archive_rows(pages(spark, "\n".join(lines), None))
    assert rows(
        archive_df, "line_no", "referencia", "fecha", "nombre", "es_update"
    ) == [
        (3, "UKMTO  INCIDENT\t007", date(2024, 3, 5), "ATTACK $1 near\rport", False),
        (4, "UKMTO INCIDENT 007/2", None, "update", True),
        (5, "UKMTO INCIDENT 007/B", date(2024, 3, 5), "x", False),
    ]


def test_extracts_report_blocks(spark):
    padding = "\N{RING BUOY}" * 600
    lines = [
        "Preamble 1NM east of nowhere",
        "attack UKMTO #012",
        "5\xa0MARCH 2024",
        "Seen 40NM west",
        "of Port Alpha , at dawn.",
        "Hijack UKMTO #13",
        "Warning UKMTO #14",
        padding,
        "31 June 2024",
        "2NM off of Beta",
        "Advisory UKMTO #15 bulletin",
    ]
    reports_df = advisories.extract_report_blocks(
        pages(spark, "\n".join(lines), "", None)
    )
    assert rows(reports_df.drop("doc_id", "fecha_raw")) == [
        (
            1,
            12,
            "attack",
            date(2024, 3, 5),
            "Seen 40NM west of Port Alpha , at dawn.",
            "40NM west of Port Alpha",
            2024,
        ),
        (2, 13, "Hijack", None, "", None, None),
        (
            3,
            14,
            "Warning",
            None,
            padding[:500],
            "2NM off of Beta Advisory UKMTO #15 bulletin",
            None,
        ),
    ]


def test_extracts_bulletin_blocks(spark):
    first = "The first long line, which describes it."
    second = "A second long line, which comes too late."
    lines = [
        "Warning and Advisory 2024-1",
        "5 Mar 2024",
        first,
        "12°30'N 043°10'E",
        "6 Mar 2024 10:00",
    ]
    lines += ["7 March 2024", second]
    page_with_duplicate = (
        "Warning and Advisory 2024-1\nIncident\n2024-3\nIncident UKMTO #2"
    )
    assert rows(
        advisories.extract_bulletin_blocks(
            pages(spark, "\n".join(lines), page_with_duplicate)
        )
    ) == [
        ("Incident UKMTO #2", "Incident", None, None, None, "s1", 1),
        (
            "Warning and Advisory 2024-1",
            "Advisory",
            "6 Mar 2024 10:00",
            "12°30'N 043°10'E",
            first,
            "s0",
            0,
        ),
    ]


def test_ingests_reports_from_page_folder(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "recent.txt").write_text(
        "Attack UKMTO #1\n31 June 2024\nseñal", encoding="utf-8"
    )
    reports_df = advisory_report_ingest(
        spark, {}, str(tmp_path / "out"), folder=str(tmp_path / "pages")
    )
    assert rows(reports_df, "ukmto_id", "fecha", "report_year", "descripcion") == [
        (1, None, 2024, "señal")
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/reports/reports_per_type_and_year")
    ) == [("Attack", 2024, 1)]
