"""Optional search filters and coverage metrics shared by both marts."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join


def equals_filter(column: str, value: object) -> Column | None:
    """Return an equality predicate, or None if ``value`` is None."""
    return None if value is None else F.col(column) == value


def contains_filter(column: str, text: str | None) -> Column | None:
    """Return a case-insensitive substring predicate, or None if ``text`` is None or empty."""
    return F.lower(column).contains(F.lower(F.lit(text))) if text else None


def country_filter(code: str | None, *columns: str) -> Column | None:
    """Return a predicate matching the upper-cased country code in any of ``columns``, or None if no code is given."""
    return (
        reduce(operator.or_, (F.col(column) == code.upper() for column in columns))
        if code
        else None
    )


def apply_filters(df: DataFrame, *filters: Column | None) -> DataFrame:
    """Apply all filters that are not None."""
    for condition in filters:
        if condition is not None:
            df = df.filter(condition)
    return df


def filter_by_dimension(
    facts: DataFrame, foreign_key: str, dimension: DataFrame, *filters: Column | None
) -> DataFrame:
    """Keep facts whose ``foreign_key`` references a dimension row that matches the filters.

    The dimension's first column is its key. The join is skipped if no filter is set.
    """
    if all(condition is None for condition in filters):
        return facts
    keys = apply_filters(dimension, *filters).select(
        F.col(dimension.columns[0]).alias(foreign_key)
    )
    return lookup_join(facts, keys, [foreign_key], "left_semi").select(*facts.columns)


def coverage_aggregates(condition: Column) -> list[Column]:
    """Build aggregates over rows matching ``condition``: the total, plus night and cross-border counts and ratios."""
    total = F.count_if(condition)
    aggregates = [total.alias("total_trips")]
    for category in ("night", "cross_border"):
        category_count = F.count_if(condition & F.col(f"is_{category}"))
        ratio = F.coalesce(F.round(F.try_divide(category_count, total), 4), F.lit(0.0))
        aggregates += [
            category_count.alias(f"{category}_trips"),
            ratio.alias(f"{category}_ratio"),
        ]
    return aggregates
