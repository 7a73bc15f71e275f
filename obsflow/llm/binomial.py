"""The lower tail of the binomial distribution as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _log_factorial(n: Column) -> Column:
    """Compute log(n!) exactly up to 20, then by Stirling's series (accurate to 12 decimals)."""
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = (x + 0.5) * F.log(x) - x + math.log(2 * math.pi) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)


def lower_tail_p_value(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability P(X <= failures) for X ~ Binomial(trials, rate).

    Returns 1 at or above the expected count, where the true value is at least 0.5. Below that,
    terms decrease towards zero failures, and those negligible at double precision are skipped.
    """
    successes = trials - failures
    log_pmf = (
        _log_factorial(trials)
        - _log_factorial(failures)
        - _log_factorial(successes)
        + failures * math.log(rate)
        + successes * math.log1p(-rate)
    )
    min_k = F.greatest(failures - F.ceil(10 * F.sqrt(failures)) - 50, F.lit(0))
    cdf_to_pmf_ratio = F.aggregate(
        F.sequence(min_k, failures),
        F.lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return F.when(
        failures < trials * rate, F.exp(log_pmf) * cdf_to_pmf_ratio
    ).otherwise(1.0)
