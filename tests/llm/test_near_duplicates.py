import random

import pytest

from riskfusion.llm import components, pivots
from riskfusion.session import create_local_dataframe
from riskfusion.storage import Scratch
from tests.helpers import rows
from tests.llm import brute_force


def generate_clustered_fingerprints(max_bit_flips):
    """Generate uniformly random fingerprints plus two clusters, each within ``max_bit_flips`` bits of its centre."""
    rng = random.Random(0)
    clustered = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips)))
        for centre in [0, rng.getrandbits(64)] * 250
    }
    return {
        value - (1 << 63)
        for value in clustered | {rng.getrandbits(64) for _ in range(200)}
    }


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"),
    [(3, 50), (5, pivots.CELL_ROWS), (0, pivots.CELL_ROWS)],
)
def test_pivot_search_matches_brute_force_even_when_oversized_cells_are_split(
    spark, max_distance, cell_rows
):
    fingerprints = generate_clustered_fingerprints(max_distance + 2)
    with Scratch(spark) as scratch:
        edges_df = pivots.find_near_duplicate_edges(
            create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
            max_distance,
            scratch,
            cell_rows,
        )
        roots = dict(rows(components.connected_components(edges_df, scratch)))
    groups = brute_force.hamming_groups(fingerprints, max_distance)
    assert roots == {
        value: min(group) for value, group in groups.items() if value != min(group)
    }


def test_connected_components_handles_long_chain_and_star_across_partitions(
    spark, many_slices
):
    chain = random.Random(0).sample(range(1, 200), 199)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(500, 999)
    ]
    with Scratch(spark) as scratch:
        roots = rows(
            components.connected_components(
                create_local_dataframe(spark, edges, components.EDGE_SCHEMA), scratch
            )
        )
    assert roots == [(node, 1) for node in range(2, 200)] + [
        (node, 500) for node in range(501, 1000)
    ]
