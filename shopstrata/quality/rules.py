"""Seven types of declarative data quality rules, evaluated as row flags or metrics.

Row rules evaluate each row independently, so any number of them share one scan. Key rules depend on
other rows and are evaluated once per distinct key, so a hot key costs no more than any other.
A row with a null input passes every rule except ``NotNull``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.config import read_settings
from shopstrata.functions.flags import all_flags
from shopstrata.functions.measures import sum_counts, safe_divide
from shopstrata.functions.text import is_full_match
from shopstrata.operators.joins import lookup_join, union_all

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Rule:
    """A named expectation about one or more ``columns`` of a ``table``."""

    name: str
    table: str
    columns: str | Sequence[str]

    @property
    def inputs(self) -> list[str]:
        return [self.columns] if isinstance(self.columns, str) else list(self.columns)

    def applies(self) -> Column:
        return reduce(and_, map(F.isnotnull, self.inputs))


class RowRule(Rule, ABC):
    @abstractmethod
    def holds(self) -> Column:
        """Return the pass condition for rows that the rule applies to."""

    def fails(self) -> Column:
        return self.applies() & self.holds().eqNullSafe(False)


class ValueRule(RowRule):
    """A row rule that each of its columns must pass independently."""

    @abstractmethod
    def accepts(self, value: Column) -> Column:
        """Return the pass condition for a single value."""

    def holds(self) -> Column:
        return reduce(and_, (self.accepts(F.col(name)) for name in self.inputs))


class KeyRule(Rule, ABC):
    @abstractmethod
    def failing(self, key_counts: DataFrame, read_table: TableReader) -> DataFrame:
        """Filter distinct keys and their ``key_rows`` counts to those that violate the rule."""

    def failing_keys(self, df: DataFrame, read_table: TableReader) -> DataFrame:
        grouped = df.filter(self.applies()).groupBy(*self.inputs)
        return self.failing(grouped.agg(F.count("*").alias("key_rows")), read_table)


@dataclass(frozen=True)
class NotNull(ValueRule):
    def applies(self) -> Column:
        return F.lit(True)

    def accepts(self, value: Column) -> Column:
        return value.isNotNull()


@dataclass(frozen=True)
class InRange(ValueRule):
    """Values must be within a range. Both bounds are inclusive and optional."""

    minimum: float | str | None = None
    maximum: float | str | None = None

    def accepts(self, value: Column) -> Column:
        meets_minimum = F.lit(True) if self.minimum is None else value >= self.minimum
        return (
            meets_minimum
            if self.maximum is None
            else meets_minimum & (value <= self.maximum)
        )


@dataclass(frozen=True)
class AcceptedValues(ValueRule):
    values: Sequence[object]

    def accepts(self, value: Column) -> Column:
        return value.isin(*self.values)


@dataclass(frozen=True)
class Pattern(ValueRule):
    """The whole value must match a Java regular expression."""

    pattern: str

    def accepts(self, value: Column) -> Column:
        return is_full_match(value, self.pattern)


@dataclass(frozen=True)
class CrossColumn(RowRule):
    """The rule's columns must satisfy a Spark SQL ``condition``."""

    condition: str

    def holds(self) -> Column:
        return F.expr(self.condition)


@dataclass(frozen=True)
class Unique(KeyRule):
    """The rule's columns must form a unique key. Every row with a duplicated key fails."""

    def failing(self, key_counts: DataFrame, read_table: TableReader) -> DataFrame:
        return key_counts.filter("key_rows > 1")


@dataclass(frozen=True)
class Referential(KeyRule):
    """The foreign key must exist in the ``parent`` table, by default in same-named columns."""

    parent: str
    parent_columns: Sequence[str] = ()

    def failing(self, key_counts: DataFrame, read_table: TableReader) -> DataFrame:
        parent_keys = (
            read_table(self.parent)
            .select(*(self.parent_columns or self.inputs))
            .distinct()
        )
        return key_counts.join(parent_keys.toDF(*self.inputs), self.inputs, "left_anti")


RULE_KINDS: Mapping[str, type[Rule]] = {
    "not_null": NotNull,
    "unique": Unique,
    "range": InRange,
    "accepted_values": AcceptedValues,
    "pattern": Pattern,
    "referential": Referential,
    "cross_column": CrossColumn,
}


def load_rules(path: str) -> list[Rule]:
    """Load rules from a YAML or JSON list, where each entry has a ``kind`` and its fields."""
    return [RULE_KINDS[fields.pop("kind")](**fields) for fields in read_settings(path)]


def _check_unique_names(rules: Sequence[Rule]) -> None:
    if len({rule.name for rule in rules}) != len(rules):
        raise ValueError("Every rule needs a name of its own.")


def flag_rows(table: str, rules: Sequence[Rule], read_table: TableReader) -> DataFrame:
    """Return every row of ``table`` with ``dq_flags`` (failed rule names) and ``failed_count``."""
    _check_unique_names(rules)
    df = flagged_df = read_table(table)
    failures = {}
    for index, rule in enumerate(rule for rule in rules if rule.table == table):
        if isinstance(rule, KeyRule):
            marker_col = f"_breaks_{index}"
            failing_keys = rule.failing_keys(df, read_table).withColumnRenamed(
                "key_rows", marker_col
            )
            flagged_df = lookup_join(flagged_df, failing_keys, rule.inputs)
            failures[rule.name] = F.isnotnull(marker_col)
        else:
            failures[rule.name] = rule.fails()
    failed_count = sum((failure.cast("int") for failure in failures.values()), F.lit(0))
    return flagged_df.select(
        *df.columns,
        all_flags(**failures).alias("dq_flags"),
        failed_count.alias("failed_count"),
    )


def measure_rules(rules: Sequence[Rule], read_table: TableReader) -> DataFrame:
    """Return the checked row count, failed row count and failure rate for each rule."""
    _check_unique_names(rules)

    def build_metric_cols(
        rule: Rule, checked_count: Column, failed_count: Column
    ) -> list[Column]:
        return [
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.table).alias("table_name"),
            checked_count.alias("checked"),
            failed_count.alias("failed"),
        ]

    metric_dfs, zero = [], F.lit(0).cast("bigint")
    for table in dict.fromkeys(rule.table for rule in rules):
        df, single_scan_metrics = read_table(table), []
        for rule in (rule for rule in rules if rule.table == table):
            if isinstance(rule, KeyRule):
                failing_keys = rule.failing_keys(df, read_table)
                metric_dfs.append(
                    failing_keys.select(
                        *build_metric_cols(rule, zero, F.sum("key_rows"))
                    )
                )
            failed_count = (
                zero if isinstance(rule, KeyRule) else F.count_if(rule.fails())
            )
            single_scan_metrics.append(
                F.struct(
                    *build_metric_cols(rule, F.count_if(rule.applies()), failed_count)
                )
            )
        metric_dfs.append(df.select(F.inline(F.array(*single_scan_metrics))))
    return (
        union_all(metric_dfs)
        .groupBy("rule_name", "table_name")
        .agg(
            *(sum_counts(name).alias(f"{name}_rows") for name in ("checked", "failed"))
        )
        .withColumn("failure_rate", safe_divide("failed_rows", "checked_rows"))
    )
