import random

import pytest

from riskfusion.llm import sample_sort
from riskfusion.llm.difference_cover import Sizes, find_repeated_windows
from riskfusion.session import create_local_dataframe
from riskfusion.storage import Scratch
from tests.helpers import rows
from tests.llm import brute_force


@pytest.mark.parametrize("length", [3, 12, 100])
def test_suffix_sort_finds_all_repeats_across_blocks_buckets_and_waves(
    spark, monkeypatch, length
):
    monkeypatch.setattr(sample_sort, "BUCKETS_PER_WAVE", 8)
    rng = random.Random(length)
    source = bytes(rng.choices(b"\0\1\xff", k=1500))
    starts = [rng.randrange(1300) for _ in range(60)]
    texts = [
        source[start : start + length + rng.randint(-2, 30)] + rng.randbytes(9)
        for start in starts
    ]
    texts += [b"\0" * 900, b"", source, b"\0" * 2000, b"ab" * 300, b"\0" * 700]
    with Scratch(spark) as scratch:
        texts_df = create_local_dataframe(
            spark, list(enumerate(texts))[::-1], "owner int, data binary"
        )
        runs = rows(
            find_repeated_windows(
                texts_df, length, scratch, Sizes(block_bytes=700, bucket_rows=1000)
            )
        )
    expected = [
        (doc_id, start)
        for doc_id, offsets in enumerate(
            brute_force.find_repeated_span_starts(texts, length)
        )
        for start in offsets
    ]
    assert [
        (doc_id, offset) for doc_id, start, end in runs for offset in range(start, end)
    ] == expected


def test_suffixes_per_block_and_bucket_stay_constant_as_text_grows():
    def estimate_suffixes_per_chunk(n_bytes):
        sizes = Sizes().for_text(n_bytes)
        return sizes.block_bytes * sizes.bucket_rows / n_bytes

    assert Sizes().for_text(1 << 20) == Sizes()
    assert (
        estimate_suffixes_per_chunk(8 << 30)
        == estimate_suffixes_per_chunk(2 << 30)
        == estimate_suffixes_per_chunk(1 << 29)
    )
    assert Sizes().for_text(1 << 50) == Sizes().for_text(8 << 30)
