"""Tests for the Bloom filter used to prefilter rows before a shuffle."""

import pytest
from pyspark.sql.functions import lit, nullif, struct

from seatwise.operators.sieve import BloomFilter
from tests.support import collect_tuples


@pytest.mark.parametrize(("most_cells", "most_passing"), [(1000, 1200), (2, 20_000)])
def test_no_false_negatives_even_when_saturated(spark, most_cells, most_passing):
    df = spark.range(20_000)
    key = struct(nullif("id", lit(0)))
    bloom_filter = BloomFilter(df.filter("id < 1000").select(key), most_cells)
    candidates = collect_tuples(bloom_filter.possible(df, key))
    rejected = collect_tuples(bloom_filter.impossible(df, key))
    assert sorted(candidates + rejected) == list(zip(range(20_000)))
    assert set(zip(range(1000))) <= set(candidates) and len(candidates) <= most_passing
