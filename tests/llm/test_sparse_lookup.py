import pytest
from pyspark.sql import functions as F

from riskfusion.llm import queries, sparse_lookup
from tests.helpers import rows


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10).toDF("key")
    flagged_df = sparse_lookup.flag_possible_matches(
        spark.range(200_000), F.col("id"), keys_df, "likely"
    )
    positive_rates = dict(
        rows(
            flagged_df.groupBy(F.expr("id % 10 = 0 AS listed")).agg(
                F.expr("avg(int(likely)) AS share")
            )
        )
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.01


@pytest.mark.parametrize(
    ("hot_share", "bits_per_key"), [(1, 12), (0.2, 12), (0.2, 0), (0, 12)]
)
def test_lookup_returns_correct_values_for_every_join_strategy(
    spark, monkeypatch, no_broadcasts, hot_share, bits_per_key
):
    monkeypatch.setattr(sparse_lookup, "HOT_SHARE", hot_share)
    monkeypatch.setattr(sparse_lookup, "BITS_PER_KEY", bits_per_key)
    lookup_df = spark.range(0, 60_000, 2).selectExpr(
        "id AS key", "-id AS value", "if(id = 0, 20000, 1) AS n_rows"
    )
    input_df = spark.range(60_000).selectExpr(
        "'old' AS value", "id", "if(id % 3 = 0, 0, nullif(id, 4)) AS key"
    )
    actual = rows(
        sparse_lookup.join_sparse_lookup(input_df, F.col("key"), lookup_df, "value"),
        "id",
        "value",
    )
    assert actual == [
        (n, 0 if n % 3 == 0 else None if n % 2 or n == 4 else -n) for n in range(60_000)
    ]
