"""Small helpers for DataFrame projections and unions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnNames = str | Sequence[str]


def as_column_names(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def make_temp_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that is not a substring of any column name in `df`."""
    while any(candidate in name.lower() for name in df.columns):
        candidate += "_"
    return candidate


def all_not_null(names: Sequence[str]) -> Column:
    """Return a predicate that no column is null. Unlike `dropna`, it supports Parquet pushdown."""
    return reduce(operator.and_, map(F.isnotnull, names))


def select_non_null(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and drop rows where any of them is null."""
    selected = df.select(*columns)
    return selected.where(all_not_null(selected.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, adding a leading `label_col` that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery."""
    return df.agg(F.count("*")).scalar()


def collect_as_records(
    df: DataFrame, order_by: ColumnNames, ascending: bool = True
) -> Column:
    """Return a scalar subquery of a small DataFrame as a sorted array of structs ([] if empty)."""
    entries = F.collect_list(
        F.struct(*as_column_names(order_by), F.struct(*df.columns).alias("record"))
    )
    return df.agg(F.sort_array(entries, ascending)["record"]).scalar()
