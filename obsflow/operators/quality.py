"""Declarative data quality checks for the curated table, and a quality gate for runs.

A rule is a Column or a SQL expression string. Strings allow checks to be stored in configuration.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import any_of
from obsflow.operators.ordering import SliceTotals
from obsflow.operators.partitioning import join_lookup, disable_broadcast, union_by_name
from obsflow.schemas import HIGH, KEY, LOW, MEASURES, PRECIPITATION
from obsflow.scratch import materialize


@dataclass(frozen=True)
class RowCheck:
    """Counts rows where the ``violated`` condition is true. A null result is not a violation."""

    name: str
    violated: Column | str
    message: str


@dataclass(frozen=True)
class LookupCheck:
    """Counts rows whose non-null ``column`` value is missing from the same column of ``lookup``."""

    name: str
    column: str
    lookup: DataFrame
    message: str


@dataclass(frozen=True)
class GroupCheck:
    """Groups by ``keys`` and counts groups where the aggregate condition ``violated`` is true."""

    name: str
    keys: tuple[str, ...]
    violated: Column | str
    message: str


Check = RowCheck | LookupCheck | GroupCheck

# The standard checks and their failure messages, in reporting order.
HIGH_NOT_NULL = RowCheck(
    "high_temperature_not_null", f"{HIGH} IS NULL", "High temperature is missing."
)
LOW_NOT_NULL = RowCheck(
    "low_temperature_not_null", f"{LOW} IS NULL", "Low temperature is missing."
)
LOW_BELOW_HIGH = RowCheck(
    "low_temp_below_high_temp",
    f"{LOW} >= {HIGH}",
    "Low temperature is not below high temperature.",
)
PRECIPITATION_NOT_NEGATIVE = RowCheck(
    "precipitation_not_negative",
    f"{PRECIPITATION} < 0",
    "Precipitation cannot be negative.",
)
UNIQUE_KEYS = GroupCheck(
    "no_duplicate_observations",
    tuple(KEY),
    "count(*) > 1",
    "Duplicate observations found.",
)
ROW_CHECKS = (HIGH_NOT_NULL, LOW_NOT_NULL, LOW_BELOW_HIGH, PRECIPITATION_NOT_NEGATIVE)
STANDARD_CHECKS = (*ROW_CHECKS, UNIQUE_KEYS)

GATE_FAILURE_PREFIX = "Quality checks failed: "


class QualityCheckError(RuntimeError):
    """Raised when checks that should pass after a job still fail."""


def violates(check: RowCheck | GroupCheck) -> Column:
    return F.expr(check.violated) if isinstance(check.violated, str) else check.violated


def status(failed_count: Column) -> Column:
    return F.when(failed_count == 0, "PASS").otherwise("FAIL")


def check_result(
    check: Check, order: int, failed_count: Column, *extra_fields: Column
) -> Column:
    """Build a result struct with the check's name, order, status, failed count and details."""
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(order).alias("check_order"),
        status(failed_count).alias("status"),
        failed_count.alias("failed_count"),
        F.when(failed_count == 0, "OK").otherwise(check.message).alias("details"),
        *extra_fields,
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or null if there are none."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.when(any_of(conditions.values()), F.concat_ws(", ", *names))


def failed_check_names(checks: Sequence[RowCheck]) -> Column:
    """Return the names of the checks that a row violates, or null if there are none."""
    return concat_matching_names({check.name: violates(check) for check in checks})


def _validate_check_names(checks: Sequence[Check]) -> None:
    if not checks or len({check.name for check in checks}) < len(checks):
        raise ValueError("Give at least one check, and each a name of its own.")


def _count_row_violations(
    df: DataFrame, checks: Mapping[str, Check], dimensions: Sequence[str]
) -> DataFrame:
    """Count row and lookup violations in one scan, aggregating before the lookup joins."""
    lookup_checks = {
        count_col: check
        for count_col, check in checks.items()
        if isinstance(check, LookupCheck)
    }
    count_exprs = [
        F.count_if(violates(check)).alias(count_col)
        for count_col, check in checks.items()
        if isinstance(check, RowCheck)
    ]
    group_keys = dict.fromkeys(
        [*dimensions, *[check.column for check in lookup_checks.values()]]
    )
    counts = df.groupBy(*group_keys).agg(F.count("*").alias("_rows"), *count_exprs)
    for count_col, check in lookup_checks.items():
        value = F.col(check.column).cast(df.schema[check.column].dataType)
        known_values = (
            check.lookup.select(value).distinct().withColumn("_known", F.lit(True))
        )
        is_unknown = F.isnotnull(check.column) & F.isnull("_known")
        counts = join_lookup(counts, known_values, [check.column])
        counts = counts.withColumn(count_col, F.when(is_unknown, F.col("_rows"))).drop(
            "_known"
        )
    return counts.select(*dimensions, *checks)


def _count_group_violations(
    df: DataFrame, count_col: str, check: GroupCheck, dimensions: Sequence[str]
) -> DataFrame:
    """Emit a count of 1 per violating group, and 0 for each ``dimensions`` value in that group."""
    group_key = F.struct(*check.keys).alias("_group")
    violations = df.groupBy(*check.keys).agg(violates(check).alias("_violated"))
    violations = violations.filter("_violated").select(group_key)
    counts = violations.select(F.lit(1).alias(count_col))
    if not dimensions:
        return counts
    members = (
        df.select(*dict.fromkeys([*check.keys, *dimensions]))
        .distinct()
        .select(group_key, *dimensions)
    )
    affected = join_lookup(members, disable_broadcast(violations), ["_group"], "inner")
    return union_by_name(
        counts, affected.select(*dimensions, F.lit(0).alias(count_col))
    )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check] = STANDARD_CHECKS,
    affected_column: str | None = None,
) -> DataFrame:
    """Run every check on ``df`` and return one result per check, even if earlier checks fail.

    If ``affected_column`` is set, the ``affected`` output column counts its distinct values among
    the violating rows.
    """
    _validate_check_names(checks)
    dimensions = [affected_column] if affected_column else []
    checks_by_col = {f"_failed_{index}": check for index, check in enumerate(checks)}
    row_checks = {
        count_col: check
        for count_col, check in checks_by_col.items()
        if not isinstance(check, GroupCheck)
    }
    count_dfs = (
        [_count_row_violations(df, row_checks, dimensions)] if row_checks else []
    )
    results = []
    for order, (count_col, check) in enumerate(checks_by_col.items(), start=1):
        has_violation = F.col(count_col) > 0
        if count_col not in row_checks:
            count_dfs.append(_count_group_violations(df, count_col, check, dimensions))
            has_violation = F.isnotnull(count_col)
        affected = [
            F.count_distinct(F.when(has_violation, F.col(c))).alias("affected")
            for c in dimensions
        ]
        results.append(
            check_result(
                check, order, F.coalesce(F.sum(count_col), F.lit(0)), *affected
            )
        )
    return (
        union_by_name(*count_dfs)
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )


def violation_counts(
    df: DataFrame, checks: Sequence[Check] = STANDARD_CHECKS
) -> dict[str, int]:
    """Return each check's ``failed_count`` by name, in check order."""
    counts = dict(run_checks(df, checks).select("check_name", "failed_count").collect())
    return {check.name: counts[check.name] for check in checks}


def assert_checks_pass(df: DataFrame, checks: Sequence[Check]) -> None:
    failed_checks = [
        name for name, count in violation_counts(df, checks).items() if count
    ]
    if failed_checks:
        raise QualityCheckError(GATE_FAILURE_PREFIX + ", ".join(failed_checks))


def validate_gate_checks(checks: Sequence[Check]) -> None:
    """Reject checks that can't be evaluated per run.

    Loads only insert new keys, so ``UNIQUE_KEYS`` is the only cross-row check known for each run.
    """
    _validate_check_names(checks)
    for check in checks:
        if not isinstance(check, RowCheck) and check is not UNIQUE_KEYS:
            raise ValueError(
                f"{check.name} can't gate single runs; use run_checks for it."
            )


class QualityGate:
    """Computes table-wide check results for each run of a bulk load, as if runs were sequential.

    A run's counts are the ``stored`` violations plus those in rows loaded up to and including that
    run. These running totals avoid rescanning the table for every run. ``runs`` must be split into
    ordered slices, and ``loads`` is true for runs that load their row. With ``already_counted``,
    those rows are already included in ``stored``, so all runs get the same results.
    """

    def __init__(
        self,
        runs: DataFrame,
        loads: Column,
        stored: Mapping[str, int],
        checks: Sequence[Check] = STANDARD_CHECKS,
        already_counted: bool = False,
    ):
        validate_gate_checks(checks)
        self._loading_runs = runs.filter(loads)
        self._stored = stored
        self._checks = {f"_added_{index}": check for index, check in enumerate(checks)}
        adds_row = loads & F.lit(not already_counted)
        adds_violation = {
            count_col: (
                F.lit(False) if check is UNIQUE_KEYS else adds_row & violates(check)
            )
            for count_col, check in self._checks.items()
        }
        self.totals = SliceTotals(runs, adds_violation)

    def violations_after(self) -> dict[str, int]:
        """Return each check's violation count after all runs have loaded."""
        return {
            check.name: self._stored[check.name] + self.totals.count(count_col)
            for count_col, check in self._checks.items()
        }

    def results(self, *extra_columns: str) -> DataFrame:
        """Return one row per loading run and check, with the run's ``position`` among all runs."""
        results = [
            check_result(check, order, F.col(count_col) + self._stored[check.name])
            for order, (count_col, check) in enumerate(self._checks.items(), start=1)
        ]
        return self.totals.with_running_counts(self._loading_runs).select(
            *extra_columns,
            self.totals.position().alias("position"),
            F.inline(F.array(*results)),
        )

    def message(self) -> Column:
        """Return the gate failure message for a loading run, or null if all its checks pass."""
        failure_conditions = {
            check.name: self.totals.has_occurred(count_col)
            | (self._stored[check.name] > 0)
            for count_col, check in self._checks.items()
        }
        return F.concat(
            F.lit(GATE_FAILURE_PREFIX), concat_matching_names(failure_conditions)
        )


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return duplicate keys and whether their rows differ in any measure.

    Keys are counted first so that only the rows of the few duplicate keys are compared.
    """
    counts = observations.groupBy(*KEY).count()
    duplicate_keys = materialize(
        counts.filter(F.col("count") > 1).select(*KEY), "repeated-keys"
    )
    measures = F.struct(*MEASURES)
    return (
        join_lookup(observations, duplicate_keys, KEY, "left_semi")
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("batch_id").alias("batch_count"),
            (F.min(measures) != F.max(measures)).alias("values_differ"),
        )
    )
