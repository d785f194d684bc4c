"""Named data-quality rules, written as SQL predicates. A null result counts as a failure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, count, count_if, expr, when

Rules = Mapping[str, str]


def violates_rule(predicate: str) -> Column:
    """Return a non-null boolean column that is true when a row violates the rule."""
    return expr(f"({predicate}) IS NOT TRUE")


def combine_rules(rules: Rules) -> str:
    """Combine the rules into a single SQL predicate with AND."""
    return " AND ".join(f"({predicate})" for predicate in rules.values()) or "TRUE"


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(combine_rules(rules))


def violates_any_rule(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a row violates any rule."""
    return violates_rule(combine_rules(rules))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if it passes them all."""
    return coalesce(
        *(when(violates_rule(predicate), name) for name, predicate in rules.items())
    )


def failure_counts(rules: Rules) -> list[Column]:
    """Return a failure count per rule, aliased to the rule name, for ``agg`` or ``observe``."""
    return [
        count_if(violates_rule(predicate)).alias(name)
        for name, predicate in rules.items()
    ]


def rule_metrics(df: DataFrame, rules: Rules) -> DataFrame:
    """Count checked and failed rows per rule in one pass. A row can fail several rules."""
    totals = df.agg(count("*").alias("checked_rows"), *failure_counts(rules))
    return totals.unpivot(
        "checked_rows", list(rules), "rule_name", "failed_rows"
    ).select("rule_name", "checked_rows", "failed_rows")


class RuleFailureCounter:
    """Counts rule failures during a write, without an extra pass over the data.

    Call ``watch`` after the last shuffle: Spark counts a retried task in the write stage
    once, but may count a recomputed upstream stage twice.
    """

    def __init__(self, rules: Rules):
        self._rules = rules
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        row_count = count("*").alias("checked_rows")
        return df.observe(self._observation, row_count, *failure_counts(self._rules))

    def counts(self) -> dict[str, int]:
        """Return ``checked_rows`` and each rule's failure count. Call this after the write."""
        metrics = self._observation.get
        return {name: metrics.get(name, 0) for name in ["checked_rows", *self._rules]}
