from bisect import bisect_left, bisect_right

from riskfusion.operators.profiling import QUARTILES
from riskfusion.plans.explore.feeds import approximate_media_quantiles
from riskfusion.plans.explore.report import exploratory_report
from tests.helpers import assert_same_rows, run_statement


def test_report_tables_match_corresponding_job_outputs(spark, tiny_dir, tmp_path):
    exploratory_report(spark, tiny_dir, str(tmp_path))
    tables = [table for table in tmp_path.iterdir() if table.name != "overview"]
    assert len(tables) == 14
    for table in tables:
        assert_same_rows(
            spark.read.parquet(str(table)), run_statement(table.name, tiny_dir)
        )


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir):
    events = run_statement("media_first_sent", data_dir).to_pandas()
    measurements = events.melt(
        "fecha", ["goldstein_scale", "avg_tone", "num_mentions"]
    ).dropna()
    groups = {
        key: sorted(values)
        for key, values in measurements.groupby(["fecha", "variable"]).value
    }
    estimates = approximate_media_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.fecha, row.measure]
        n, tolerance = len(values), 1 + len(values) / 100
        assert (row.n_values, row.minimum, row.maximum) == (n, values[0], values[-1])
        for name, quantile in QUARTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
