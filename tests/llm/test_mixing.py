import base64
import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest

from riskfusion.llm import mixing
from riskfusion.session import create_local_dataframe
from tests.helpers import rows
from tests.llm import brute_force

WEIGHTS = {"lang": {"en": 3}, "source": {"spam": 0}}
RECIPE = mixing.Recipe({"wiki": "books"}, WEIGHTS, total_tokens=800, max_epochs=1)


def allocate_budgets(spark, config, blog_tokens, forum_tokens, diary_tokens):
    leaves = [
        ("web", "en", "blog", blog_tokens),
        ("web", "en", "forum", forum_tokens),
        ("web", None, "diary", diary_tokens),
        ("web", "en", "spam", 999),
        ("books", "en", "wiki", 999),
    ]
    supply_df = create_local_dataframe(
        spark, leaves, "domain string, lang string, source string, supply long"
    )
    return dict(
        rows(mixing.allocate_token_budgets(supply_df, config), "source", "budget")
    )


@pytest.mark.parametrize(
    ("supplies", "expected"),
    [
        ((999, 999, 999), {"blog": 150, "forum": 150, "diary": 100, "wiki": 400}),
        ((10, 999, 999), {"blog": 10, "forum": 290, "diary": 100, "wiki": 400}),
        ((10, 20, 999), {"blog": 10, "forum": 20, "diary": 370, "wiki": 400}),
        ((10, 20, 30), {"blog": 10, "forum": 20, "diary": 30, "wiki": 740}),
    ],
)
def test_redistributes_unused_budget_to_siblings_before_parent_level(
    spark, supplies, expected
):
    assert allocate_budgets(spark, RECIPE, *supplies) == expected


def test_budgets_are_integers_and_capped_by_max_epochs(spark):
    assert (
        sum(allocate_budgets(spark, replace(RECIPE, total_tokens=7), 9, 9, 9).values())
        == 7
    )
    budgets = allocate_budgets(
        spark, replace(RECIPE, total_tokens=10**15, max_epochs=3), 1, 2, 10**12
    )
    assert budgets == {"blog": 3, "forum": 6, "diary": 3 * 10**12, "wiki": 2997}


@pytest.mark.parametrize("total", [1001, 40_007])
def test_many_similar_sources_get_budgets_within_one_token_of_exact_share(
    spark, no_broadcasts, total
):
    rng = random.Random(total)
    supplies = {
        f"host{i}": 40 if i % 3 == 0 else rng.randint(1, 60) for i in range(3000)
    }
    weights = {"host0": 7.5, "host1": 0.25, "host2": 300}
    leaves = [("web", "en", *leaf) for leaf in supplies.items()]
    supply_df = create_local_dataframe(
        spark, leaves, "domain string, lang string, source string, supply long"
    )
    config = mixing.Recipe(
        weights={"source": weights}, total_tokens=total, max_epochs=1
    )
    budgets = Counter(
        dict(rows(mixing.allocate_token_budgets(supply_df, config), "source", "budget"))
    )
    exact_shares = brute_force.allocate_capped_shares(total, supplies, weights)
    assert budgets.total() == total and budgets <= Counter(supplies)
    assert all(abs(budgets[source] - exact_shares[source]) < 1 for source in supplies)


@pytest.mark.parametrize(
    "wrong",
    [{"weights": {"host": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_config(wrong):
    with pytest.raises(ValueError):
        mixing.Recipe(**wrong)
