"""Deterministic deduplication that keeps one row per key based on ordering columns.

Both operators are aggregations, so duplicates of a hot key are combined before the shuffle, unused
columns are pruned, and they work unchanged as stateful streaming aggregations. Rows that tie on
the ordering columns must be exact duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.frames import ColumnNames, all_not_null, as_column_names


def keep_first_per_key(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames = "line_no"
) -> DataFrame:
    """Return the row with the lowest `order_by` value for each non-null `key`."""
    return _deduplicate_by_key(
        df, as_column_names(key), as_column_names(order_by), F.min_by
    )


def keep_last_per_key(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Return the row with the highest `order_by` value for each non-null `key`."""
    return _deduplicate_by_key(
        df, as_column_names(key), as_column_names(order_by), F.max_by
    )


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    value_cols = [name for name in df.columns if name not in key_cols]
    grouped = df.where(all_not_null(key_cols)).groupBy(*key_cols)
    return grouped.agg(*[agg_func(name, ordering) for name in value_cols]).toDF(
        *key_cols, *value_cols
    )
