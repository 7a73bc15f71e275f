"""Column expressions for dates, exact rounding, JSON, distances and text formats."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false, so it can be negated safely."""
    return as_column(condition).eqNullSafe(True)


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN that returns the first matching case's value, or null if none match."""
    first_case, *other_cases = cases
    return reduce(lambda acc, case: acc.when(*case), other_cases, F.when(*first_case))


def evaluate_once(*columns: ColumnOrName) -> Column:
    """Project expensive columns through a generator so downstream filters reuse their values.

    Predicate pushdown inlines a column's expression into every filter on it, which would parse
    a response body once per condition. The optimizer can't inline a generator's output.
    """
    return F.inline(F.array(F.struct(*columns)))
