"""Unique, not-null, precision and length constraints, validated on load as Parquet enforces none."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    nullif,
    when,
)

from cartera.functions.amounts import total
from cartera.storage.scratch import Scratch


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint, violated when the SQL condition ``broken_if`` is true."""

    name: str
    broken_if: str


@dataclass(frozen=True)
class Unique:
    """A unique constraint, violated by every row with a duplicate non-null value in ``column``."""

    name: str
    column: str


Rule = RowRule | Unique


def not_null(name: str, column: str) -> RowRule:
    return RowRule(name, f"{column} IS NULL")


def max_digits(name: str, column: str, digits: int) -> RowRule:
    """Limit the number of digits in ``column``, excluding the sign. Nulls pass."""
    max_value = 10**digits - 1
    return RowRule(name, f"{column} < -{max_value} OR {column} > {max_value}")


def max_length(name: str, column: str, max_chars: int) -> RowRule:
    """Limit the length of ``column``, measured in code points. Nulls pass."""
    return RowRule(name, f"length({column}) > {max_chars:d}")


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a load. ``bad_rows`` counts rows that violate any row-level rule."""

    rows: int
    bad_rows: int
    violations: Mapping[str, int]

    @property
    def accepted(self) -> bool:
        return not self.violations


def validate(
    df: DataFrame, rules: Sequence[Rule], existing_df: DataFrame | None = None
) -> ValidationResult:
    """Validate ``df`` against ``rules``. Uniqueness is also checked against ``existing_df``."""
    return _build_validation_result(
        _rule_counts(df, rules, existing_df).first().asDict(), rules
    )


def stage_validated(
    df: DataFrame, rules: Sequence[RowRule], scratch: Scratch
) -> tuple[DataFrame, ValidationResult]:
    """Stage ``df`` and validate its rows in a single pass."""
    observation = Observation()
    staged_df = scratch.stage(df.observe(observation, *_row_rule_counts(rules)))
    return staged_df, _build_validation_result(observation.get, rules)


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule, with ``rule_name`` and the violating row count in ``violations``."""
    rule_names = [rule.name for rule in rules]
    return _rule_counts(df, rules, None).unpivot(
        [], rule_names, "rule_name", "violations"
    )


def broken_rules(rules: Sequence[RowRule]) -> Column:
    """Return the comma-separated names of the rules a row violates, or null for a valid row."""
    violated_names = (when(expr(rule.broken_if), rule.name) for rule in rules)
    return nullif(concat_ws(",", *violated_names), lit(""))


def _build_validation_result(
    counts: Mapping[str, int], rules: Sequence[Rule]
) -> ValidationResult:
    violations = {rule.name: counts[rule.name] for rule in rules if counts[rule.name]}
    return ValidationResult(counts["_rows"], counts["_bad_rows"], violations)


def _row_rule_counts(rules: Sequence[RowRule]) -> list[Column]:
    any_violation = " OR ".join(f"({rule.broken_if})" for rule in rules) or "false"
    return [
        count("*").alias("_rows"),
        count_if(expr(any_violation)).alias("_bad_rows"),
        *(count_if(expr(rule.broken_if)).alias(rule.name) for rule in rules),
    ]


def _rule_counts(
    df: DataFrame, rules: Sequence[Rule], existing_df: DataFrame | None
) -> DataFrame:
    """Return one row of counts. Row rules share a scan, and only unique columns are shuffled."""
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    unique_rules = [rule for rule in rules if isinstance(rule, Unique)]
    counts_df = df.agg(*_row_rule_counts(row_rules))
    duplicate_counts = (
        _count_duplicate_rows(df, rule.column, existing_df).alias(rule.name)
        for rule in unique_rules
    )
    return counts_df.select("*", *duplicate_counts)


def _count_duplicate_rows(
    df: DataFrame, column: str, existing_df: DataFrame | None
) -> Column:
    values_df = df.select(column, lit(1).alias("_offered"))
    if existing_df is not None:
        candidates_df = existing_df.filter(
            col(column) >= df.agg(F.min(column)).scalar()
        )
        values_df = values_df.union(candidates_df.select(column, lit(0)))
    value_counts_df = (
        values_df.dropna().groupBy(column).agg(count("*"), F.sum("_offered"))
    )
    duplicates_df = value_counts_df.toDF("value", "copies", "offered").filter(
        "copies > 1"
    )
    return duplicates_df.agg(total("offered")).scalar()
