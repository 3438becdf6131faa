"""Key, referential integrity and column width constraints for mart tables, validated without a database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import lookup_join

_RULE_COLUMNS = ["table_name", "column_name", "rule"]
_NOT_NULL_KINDS = ("primary_key", "unique", "not_null", "unmatched")
_UNIQUE_KINDS = ("primary_key", "unique")


@dataclass(frozen=True)
class TableSpec:
    """A mart table's primary key, the dimension each foreign key references, and its column constraints."""

    name: str
    key: str
    dimensions: Mapping[str, "TableSpec"] = field(default_factory=dict)
    unique: Sequence[str] = ()
    required: Sequence[str] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    times: Sequence[str] = ()


@dataclass(frozen=True)
class Rule:
    """A validation rule for a single column.

    ``kind`` is ``primary_key`` or ``unique`` (no nulls or duplicates), ``not_null``, ``foreign_key`` (null or
    present in its dimension), ``unmatched`` (a foreign key left null by a failed lookup) or ``width``.
    """

    table: TableSpec
    column: str
    kind: str


def build_rules(
    tables: Sequence[TableSpec], key_rule: str = "primary_key", unmatched: bool = False
) -> list[Rule]:
    """Build the rules defined by the table specs. If ``unmatched`` is set, also report null foreign keys."""
    return [
        Rule(table, column, kind)
        for table in tables
        for kind, columns in (
            (key_rule, [table.key]),
            ("unique", table.unique),
            ("not_null", table.required),
            ("foreign_key", table.dimensions),
            ("unmatched", table.dimensions if unmatched else ()),
            ("width", table.widths),
        )
        for column in columns
    ]


def _rule_label_columns(rule: Rule) -> list[Column]:
    return [
        F.lit(value).alias(name)
        for name, value in zip(_RULE_COLUMNS, (rule.table.name, rule.column, rule.kind))
    ]


def _row_violates_rule(rule: Rule) -> Column:
    if rule.kind == "width":
        return F.length(rule.column) > rule.table.widths[rule.column]
    return F.isnull(rule.column) if rule.kind in _NOT_NULL_KINDS else F.lit(False)


def _count_row_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count a table's row-level violations in a single scan, returning one row per rule."""
    counts = (
        F.struct(
            *_rule_label_columns(rule),
            F.count("*").alias("checked"),
            F.count_if(_row_violates_rule(rule)).alias("violations"),
        )
        for rule in rules
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _select_key_values(df: DataFrame, rule: Rule) -> DataFrame:
    """Select the values a key rule checks, tagged with the key column (``domain``) they must be unique or exist in."""
    dimension = (
        rule.table.dimensions[rule.column] if rule.kind == "foreign_key" else None
    )
    domain = (
        f"{dimension.name}.{dimension.key}"
        if dimension
        else f"{rule.table.name}.{rule.column}"
    )
    return df.select(
        *_rule_label_columns(rule),
        F.lit(domain).alias("domain"),
        F.col(rule.column).cast("string").alias("value"),
    )


def _count_key_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Count duplicate keys and orphaned foreign keys across all tables using one shared aggregation."""
    value_counts = (
        reduce(
            DataFrame.union,
            (_select_key_values(tables[rule.table.name], rule) for rule in rules),
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*_RULE_COLUMNS, "domain", "value")
        .agg(F.count("*").alias("violations"))
    )
    is_key = F.col("rule").isin(*_UNIQUE_KINDS)
    keys = value_counts.filter(is_key)
    orphaned = lookup_join(
        value_counts.filter(~is_key),
        keys.select("domain", "value"),
        ["domain", "value"],
        "left_anti",
    )
    return (
        keys.filter(F.col("violations") > 1)
        .unionByName(orphaned)
        .select(*_RULE_COLUMNS, "violations")
    )


def check_constraints(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with the number of rows ``checked`` and the number of ``violations``.

    Every row with a duplicate key counts as a violation. ``rules`` must cover the key of each referenced dimension.
    """
    row_violations = [
        _count_row_violations(df, [rule for rule in rules if rule.table.name == name])
        for name, df in tables.items()
    ]
    key_rules = [rule for rule in rules if rule.kind in (*_UNIQUE_KINDS, "foreign_key")]
    return (
        reduce(DataFrame.union, row_violations)
        .unionByName(_count_key_violations(tables, key_rules), allowMissingColumns=True)
        .groupBy(*_RULE_COLUMNS)
        .agg(F.sum("checked").alias("checked"), F.sum("violations").alias("violations"))
    )
