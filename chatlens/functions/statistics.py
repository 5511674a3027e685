"""Aggregates and closed-form statistics for comparing the toxic and non-toxic groups."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    cosh,
    covar_samp,
    exp,
    lit,
    log1p,
    nullif,
    sequence,
    sqrt,
    try_divide,
    var_samp,
    when,
)

TOXICITY_GROUPS = {"toxic": True, "non_toxic": False}
MIN_P_VALUE = 1e-300

# Trapezoid rule grid for two_tailed_p; discretisation and truncation errors both stay near 1e-16.
_INTEGRATION_STEP = 0.125
_INTEGRATION_STEPS_PER_SIDE = 320


def value_if_in_group(value: Column, is_toxic: Column, group: str) -> Column:
    """Return the value for rows in the group; null for the other group or a null toxicity flag."""
    return when(is_toxic == TOXICITY_GROUPS[group], value)


def sample_variance(value: Column) -> Column:
    """Return a sample variance aggregate: exactly 0 for constant values, null for fewer than two.

    Merging partial aggregates can leave a constant column with a variance near 1e-33, and
    dividing by that would produce a spuriously large test statistic.
    """
    return var_samp(value) * (F.min(value) != F.max(value)).cast("double")


def correlation(x: Column, y: Column) -> Column:
    """Return a Pearson correlation aggregate over complete pairs; null if x or y is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return try_divide(covar_samp(x, y), sqrt(sample_variance(x) * sample_variance(y)))


def moments_by_toxicity(value: Column, is_toxic: Column) -> list[Column]:
    """Aggregate non-null values into n, mean and variance per group: n_toxic, n_non_toxic, etc."""
    group_values = {
        group: value_if_in_group(value, is_toxic, group) for group in TOXICITY_GROUPS
    }
    agg_funcs = {"n": F.count, "mean": avg, "variance": sample_variance}
    return [
        agg_func(group_values[group]).alias(f"{name}_{group}")
        for name, agg_func in agg_funcs.items()
        for group in TOXICITY_GROUPS
    ]


class Moments(NamedTuple):
    """The sample size, mean and sample variance of one group."""

    n: Column
    mean: Column
    variance: Column

    @classmethod
    def of(cls, group: str) -> "Moments":
        """Return the columns produced by moments_by_toxicity for the given group."""
        return cls(*[col(f"{name}_{group}") for name in cls._fields])


def welch_t(first: Moments, second: Moments) -> tuple[Column, Column]:
    """Return Welch's t (first minus second) and its degrees of freedom; null where undefined."""
    a = try_divide(first.variance, first.n)
    b = try_divide(second.variance, second.n)
    t_value = try_divide(first.mean - second.mean, sqrt(a + b))
    dof_denominator = try_divide(a * a, first.n - 1) + try_divide(b * b, second.n - 1)
    return t_value, try_divide(F.pow(a + b, 2), dof_denominator)


def pooled_std(first: Moments, second: Moments) -> Column:
    """Return the pooled standard deviation with weights n - 1, or null if undefined or 0."""
    sum_squares = (first.n - 1) * first.variance + (second.n - 1) * second.variance
    return when(sum_squares > 0, sqrt(try_divide(sum_squares, first.n + second.n - 2)))


def two_tailed_p(t_value: Column, dof: Column) -> Column:
    """Return the two-tailed p-value for Student's t; values below 1e-300 become 0.

    Craig's form of the normal tail, averaged over the chi-squared variance, gives

        p = 1/pi * integral over all s of (1 + t^2 (1 + e^(2s)) / dof)^(-dof/2) / cosh(s).

    This needs no gamma function and stays precise in the far tails because all terms are positive.
    """

    def integrand(step: Column) -> Column:
        s = step * _INTEGRATION_STEP
        return exp(-dof / 2 * log1p(t_value * t_value * (1 + exp(2 * s)) / dof)) / cosh(
            s
        )

    steps = sequence(
        lit(-_INTEGRATION_STEPS_PER_SIDE), lit(_INTEGRATION_STEPS_PER_SIDE)
    )
    return aggregate(
        steps,
        lit(0.0),
        lambda area, step: area + integrand(step) * (_INTEGRATION_STEP / math.pi),
        lambda area: when(area < MIN_P_VALUE, 0.0).when(area > 1, 1.0).otherwise(area),
    )


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval for a proportion; null for zero trials."""
    trials = nullif(trials, lit(0))
    centre = successes + z * z / 2
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    lower = when(successes == 0, 0.0).otherwise(centre - margin)
    upper = when(successes == trials, trials + z * z).otherwise(centre + margin)
    return lower / (trials + z * z), upper / (trials + z * z)


def cohens_kappa(
    both: Column, only_first: Column, only_second: Column, neither: Column
) -> Column:
    """Return Cohen's kappa for two binary raters, or null if the expected chance agreement is 1."""
    a, b, c, d = (
        count.cast("double") for count in (both, only_first, only_second, neither)
    )
    return try_divide(2 * (a * d - b * c), (a + b) * (b + d) + (a + c) * (c + d))
