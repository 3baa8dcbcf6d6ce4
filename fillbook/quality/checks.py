"""The four types of data quality check. Comparisons are exact, and nulls fail only :class:`NotNull`."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from fillbook.operators.frames import union_all
from fillbook.operators.joins import lookup

RelationResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about one column of a named relation.

    :meth:`violations` lists individual failures. The quality report counts those failures for many checks
    in one pass: it groups by each check's :meth:`evidence` and applies :meth:`failures` to the counts.
    """

    kind: ClassVar[str]
    # Whether values are counted for all rows or only for invalid ones.
    tallies_all_rows: ClassVar[bool] = False
    relation: str
    column: str

    def label(self, violations_df: DataFrame) -> DataFrame:
        """Prepend this check's relation and column name to ``violations_df``."""
        return violations_df.select(
            lit(self.relation).alias("relation"),
            lit(self.column).alias("column_name"),
            "*",
        )

    def stand_in(self) -> "Check":
        """Return the equivalent check whose failure count is reported for this one."""
        return self

    @abstractmethod
    def violations(self, resolve_relation: RelationResolver) -> DataFrame:
        """Return one row per failure, or no rows if the check passes."""

    @abstractmethod
    def evidence(self) -> Column:
        """Return the expression whose values are counted. It is null for rows that cannot fail the check."""

    @staticmethod
    @abstractmethod
    def failures(occurrences: Column, has_parent: Column) -> Column:
        """Return the failure count for one distinct value."""


@dataclass(frozen=True)
class NotNull(Check):
    """Fails once per row with a null. ``row_id`` is the column that identifies the failing row."""

    kind = "not_null"
    row_id: str

    def violations(self, resolve_relation: RelationResolver) -> DataFrame:
        return (
            resolve_relation(self.relation)
            .filter(isnull(self.column))
            .select(col(self.row_id).alias("row_id"))
        )

    def evidence(self) -> Column:
        return when(isnull(self.column), "")

    @staticmethod
    def failures(occurrences: Column, has_parent: Column) -> Column:
        return occurrences


@dataclass(frozen=True)
class Unique(Check):
    """Fails once per distinct duplicated value.

    ``same_in`` names a relation whose column has identical non-null values; the report counts them once for both.
    """

    kind = "unique"
    tallies_all_rows = True
    same_in: str | None = None

    def stand_in(self) -> Check:
        return Unique(self.same_in or self.relation, self.column)

    def violations(self, resolve_relation: RelationResolver) -> DataFrame:
        return _count_by_value(resolve_relation(self.relation), self.evidence()).filter(
            col("occurrences") > 1
        )

    def evidence(self) -> Column:
        return col(self.column)

    @staticmethod
    def failures(occurrences: Column, has_parent: Column) -> Column:
        return (occurrences > 1).cast("bigint")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once per distinct value that is not in ``values``."""

    kind = "accepted_values"
    values: tuple[str, ...]

    def violations(self, resolve_relation: RelationResolver) -> DataFrame:
        return _count_by_value(resolve_relation(self.relation), self.evidence())

    def evidence(self) -> Column:
        value = col(self.column)
        return when(~value.isin(*self.values), value)

    @staticmethod
    def failures(occurrences: Column, has_parent: Column) -> Column:
        return lit(1)


@dataclass(frozen=True)
class Relationship(Check):
    """Fails once per row whose foreign key is missing from the column of the same name in ``parent``."""

    kind = "relationships"
    tallies_all_rows = True
    parent: str
    row_id: str

    def violations(self, resolve_relation: RelationResolver) -> DataFrame:
        child_df = resolve_relation(self.relation).filter(isnotnull(self.column))
        orphans_df = lookup(
            child_df,
            resolve_relation(self.parent).select(self.column).distinct(),
            self.column,
            "left_anti",
        )
        return orphans_df.select(
            col(self.row_id).alias("row_id"), col(self.column).alias("field_value")
        )

    def evidence(self) -> Column:
        return col(self.column)

    @staticmethod
    def failures(occurrences: Column, has_parent: Column) -> Column:
        return when(has_parent, 0).otherwise(occurrences)


def list_violations(
    resolve_relation: RelationResolver, checks: Iterable[Check]
) -> DataFrame:
    """Return all violations, labelled by relation and column. Null checks on the same relation share a scan."""
    not_null_cols = defaultdict(list)
    violation_dfs = []
    for check in checks:
        if isinstance(check, NotNull):
            not_null_cols[check.relation, check.row_id].append(check.column)
        else:
            violation_dfs.append(check.label(check.violations(resolve_relation)))
    for (relation, row_id), columns in not_null_cols.items():
        null_col_names = [when(isnull(column), column) for column in columns]
        invalid_df = resolve_relation(relation).filter(
            reduce(or_, map(isnull, columns))
        )
        column_name = explode(array_compact(array(null_col_names))).alias("column_name")
        violation_dfs.append(
            invalid_df.select(
                lit(relation).alias("relation"),
                column_name,
                col(row_id).alias("row_id"),
            )
        )
    return union_all(violation_dfs)


def _count_by_value(df: DataFrame, value: Column) -> DataFrame:
    non_null_df = df.select(value.alias("field_value")).filter(isnotnull("field_value"))
    return non_null_df.groupBy("field_value").agg(count("*").alias("occurrences"))
