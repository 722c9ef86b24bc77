"""Reconciliation of a warehouse table against a full extract of its source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when


def audit_copy(
    copy_df: DataFrame, source_df: DataFrame, key_col: str, updated_at_col: str
) -> DataFrame:
    """Return (key_col, finding, differing_columns, unstamped) for each primary key whose rows do not match.

    A row is `missing` (source only), `surplus` (copy only) or `different`, in which case `differing_columns` lists the
    mismatched columns in schema order. `unstamped` flags rows that differ although `updated_at_col` is unchanged,
    which an incremental load cannot detect. Comparison is exact and null-safe, and NaN equals NaN.
    """
    value_cols = [name for name in copy_df.columns if name != key_col]
    copy_row = col("ours")
    source_row = col("theirs")
    finding = (
        when(copy_row.isNull(), "missing")
        .when(source_row.isNull(), "surplus")
        .otherwise("different")
    )
    diff_cols = concat_ws(
        ",",
        *(
            when(~copy_row[name].eqNullSafe(source_row[name]), name)
            for name in value_cols
        )
    )
    return (
        copy_df.select(key_col, struct(*value_cols).alias("ours"))
        .join(
            source_df.select(key_col, struct(*value_cols).alias("theirs")),
            key_col,
            "full",
        )
        .filter((finding != "different") | (diff_cols != ""))
        .select(
            key_col,
            finding.alias("finding"),
            when(finding == "different", diff_cols).alias("differing_columns"),
            (copy_row[updated_at_col] == source_row[updated_at_col])
            .eqNullSafe(True)
            .alias("unstamped"),
        )
    )
