"""Test query batching within a nearest-neighbour search task."""

import pyarrow as pa
import pytest

from riskfusion.operators import neighbours


@pytest.mark.parametrize("per_batch", [7, 100, 1000])
@pytest.mark.parametrize("sizes", [[], [100], [104], [125], [100, 26], [100, 100, 110]])
def test_rebatch_merges_small_remainder_to_avoid_extra_index_scan(sizes, per_batch):
    queries = pa.table({"id": pa.array(range(sum(sizes)), pa.int64())})
    batches = list(neighbours._rebatch(queries.to_batches(per_batch), 100))
    assert [len(batch) for batch in batches] == sizes
    assert pa.Table.from_batches(batches, queries.schema) == queries
