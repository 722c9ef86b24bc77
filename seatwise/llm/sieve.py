"""An anti join with a Bloom prefilter, for wide tables where few rows are removed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from seatwise.llm.columns import temp_column_name
from seatwise.operators.sieve import BloomFilter


def prefiltered_anti_join(
    df: DataFrame, join_key: Column, keys_df: DataFrame
) -> DataFrame:
    """Anti join `df` against the materialized `keys_df`, scanning `df` twice but shuffling only possible matches."""
    bloom_filter = BloomFilter(keys_df)
    key_col = temp_column_name("key")
    false_positives_df = bloom_filter.possible(df, join_key).join(
        keys_df.toDF(key_col), join_key == col(key_col), "left_anti"
    )
    return bloom_filter.impossible(df, join_key).union(false_positives_df)
