"""Probability distributions as column expressions.

The normal distribution functions run on every row, so they use rational approximations that support Spark codegen.
They are split across several projections because a single expression would be too large for the JVM to JIT-compile.
The F and chi-squared tail probabilities run once per test and call Commons Math, which ships with Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.frames import col

# p-values below this are reported as 0 because their digits are not meaningful.
MIN_P_VALUE = 1e-12

# Coefficients of the normal quantile function, highest power first, as (numerator, denominator).
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_QUANTILE_CENTRAL_COEFFS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_QUANTILE_TAIL_COEFFS = (
    (
        0.0007745450142783414,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-09,
        0.0005475938084995345,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_QUANTILE_FAR_TAIL_COEFFS = (
    (
        2.0103343992922881e-07,
        2.7115555687434876e-05,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-07,
        1.8463183175100548e-05,
        0.0007868691311456133,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)

# Coefficients of the normal tail divided by exp(-z^2 / 2), in the same layout.
# Hart (1968), "Computer Approximations", number 5666.
_TAIL_RATIO_COEFFS = (
    (
        0.0352624965998911,
        0.700383064443688,
        6.37396220353165,
        33.912866078383,
        112.079291497871,
        221.213596169931,
        220.206867912376,
    ),
    (
        0.0883883476483184,
        1.75566716318264,
        16.064177579207,
        86.7807322029461,
        296.564248779674,
        637.333633378831,
        793.826512519948,
        440.413735824752,
    ),
)

_MAX_FACTORIAL_INPUT = 20


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    total = F.lit(coefficients[0])
    for coefficient in coefficients[1:]:
        total = total * x + coefficient
    return total


def _evaluate_rational(
    x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
) -> Column:
    return _evaluate_polynomial(x, coefficients[0]) / _evaluate_polynomial(
        x, coefficients[1]
    )


def with_normal_quantile(
    df: DataFrame, name: str, probability: str | Column
) -> DataFrame:
    """Add a standard normal quantile column, accurate to double precision; null for probabilities outside (0, 1)."""
    p = F.col("_p")
    tail_depth = F.col("_depth")
    x = F.col("_x")
    offset = p - 0.5
    is_central = F.abs(offset) <= 0.425
    is_near_tail = tail_depth <= 5
    tail = F.when(is_near_tail, _evaluate_rational(x, _QUANTILE_TAIL_COEFFS)).when(
        ~is_near_tail, _evaluate_rational(x, _QUANTILE_FAR_TAIL_COEFFS)
    )
    argument = (
        F.when(is_central, 0.180625 - offset * offset)
        .when(is_near_tail, tail_depth - 1.6)
        .otherwise(tail_depth - 5)
    )
    return (
        df.withColumn("_p", col(probability))
        .withColumn("_depth", F.when(~is_central, F.sqrt(-F.log(F.least(p, 1 - p)))))
        .withColumn("_x", F.zeroifnull(argument))
        .withColumn(
            name,
            F.when(
                is_central, offset * _evaluate_rational(x, _QUANTILE_CENTRAL_COEFFS)
            ).otherwise(F.sign(offset) * tail),
        )
        .drop("_p", "_depth", "_x")
    )


def with_normal_cdf(df: DataFrame, name: str, score: str | Column) -> DataFrame:
    """Add a standard normal CDF column, with an absolute error below 1e-14."""
    z, x = F.col("_z"), F.col("_x")
    tail = F.exp(x * x / -2) * _evaluate_rational(x, _TAIL_RATIO_COEFFS)
    return (
        df.withColumn("_z", col(score))
        .withColumn("_x", F.least(F.abs(z), F.lit(40.0)))
        .withColumn(name, 0.5 + F.sign(z) * (0.5 - tail))
        .drop("_z", "_x")
    )


def _commons_math_p_value(
    class_name: str,
    method: str,
    is_valid: Column,
    *args: Column,
    times: Column | int = 1,
) -> Column:
    """Compute a p-value with Commons Math, multiplied by ``times`` and capped at 1; null unless ``is_valid``."""
    safe_args = [F.when(is_valid, arg.cast("double")).otherwise(1.0) for arg in args]
    result = F.reflect(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *safe_args,
    )
    return F.when(
        is_valid,
        _zero_small_p_value(F.least(result.cast("double") * times, F.lit(1.0))),
    )


def _zero_small_p_value(p_value: Column) -> Column:
    return F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def normal_two_sided_p_value(
    score: str | Column, num_tests: Column | int = 1
) -> Column:
    """Return the two-sided p-value of a z-score, Bonferroni-corrected for ``num_tests`` tests."""
    z = col(score)
    return _commons_math_p_value(
        "Erf", "erfc", z.isNotNull(), F.abs(z) / 2**0.5, times=num_tests
    )


def f_p_value(
    statistic: str | Column, df_between: str | Column, df_within: str | Column
) -> Column:
    """Return the upper-tail F probability; null if the statistic or degrees of freedom are missing or invalid."""
    f = col(statistic)
    d1 = col(df_between)
    d2 = col(df_within)
    is_valid = (f >= 0) & (d1 > 0) & (d2 > 0)
    return _commons_math_p_value(
        "Beta",
        "regularizedBeta",
        is_valid,
        F.try_divide(d2, d2 + d1 * f),
        d2 / 2,
        d1 / 2,
    )


def chi2_p_value(statistic: str | Column, df: str | Column) -> Column:
    """Return the upper-tail chi-squared probability; null if either argument is missing or invalid."""
    x, df = col(statistic), col(df)
    return _commons_math_p_value(
        "Gamma", "regularizedGammaQ", (x >= 0) & (df > 0), df / 2, x / 2
    )


def kolmogorov_p_value(statistic: str | Column, sample_size: str | Column) -> Column:
    """Return the p-value of a two-sided, one-sample Kolmogorov-Smirnov test.

    The result is exact for sample sizes up to 20. Larger samples use the asymptotic Kolmogorov distribution with
    the finite-sample correction of Vrbik (2018), whose error starts at about 0.001 and decreases with sample size.
    """
    d, n = col(statistic), col(sample_size)
    x = F.sqrt(n) * d
    corrected = x + F.try_divide(F.lit(1 / 6), F.sqrt(n)) + F.try_divide(x - 1, n * 4.0)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(30)),
        F.lit(0.0),
        lambda acc, k: acc - 2 * F.pow(-1.0, k) * F.exp(-2 * F.pow(k * corrected, 2.0)),
    )
    tail = (
        F.when(n <= _MAX_FACTORIAL_INPUT, 1 - _kolmogorov_exact_cdf(d, n))
        .when(corrected < 0.2, 1.0)
        .otherwise(series)
    )
    return F.when(d.isNotNull(), _zero_small_p_value(tail))


def _kolmogorov_exact_cdf(d: Column, n: Column) -> Column:
    """Compute the exact KS CDF at ``d`` for sample size ``n`` from the leading minors of Steck's (1971) determinant."""

    def append_minor(minors: Column, size: Column) -> Column:
        def add_term(acc: Column, k: Column) -> Column:
            width = F.least((size - k) / n + d, F.lit(1.0)) - F.greatest(
                size / n - d, F.lit(0.0)
            )
            return acc - F.get(minors, size - k) * F.pow(
                F.least(-width, F.lit(0.0)), k
            ) / F.factorial(k)

        return F.array_append(
            minors, F.aggregate(F.sequence(F.lit(1), size), F.lit(0.0), add_term)
        )

    minors = F.aggregate(
        F.sequence(F.lit(1), n.cast("int")), F.array(F.lit(1.0)), append_minor
    )
    return F.factorial(n) * F.element_at(minors, -1)
