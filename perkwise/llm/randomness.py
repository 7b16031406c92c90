"""Column expressions that test whether a token is uniformly random over the alphabet of its encoding."""

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    call_function,
    cbrt,
    coalesce,
    exp,
    greatest,
    least,
    length,
    lit,
    log,
    position,
    signum,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from perkwise.llm.columns import let

MIN_P_VALUE = 1e-300
# On random tokens the runs and serial statistics have correlation 0.75, which inflates the joint statistic's variance.
VARIANCE_INFLATION = 1.37


@dataclass(frozen=True)
class Encoding:
    """An encoding's alphabet, split into character classes, and the regex that identifies its tokens."""

    name: str
    classes: tuple[str, ...]
    shape: str

    def as_struct(self) -> Column:
        """Return the name and character classes as a literal struct."""
        return struct(
            lit(self.name).alias("name"), lit([*self.classes]).alias("classes")
        )


_ALPHANUMERIC = (string.ascii_uppercase, string.ascii_lowercase, string.digits)
# Ordered by alphabet size; the first match wins. Single-case encodings require digits among the letters,
# so that a long word falls through to a larger alphabet, most of which it does not use.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789"), "[0-9]++"),
    Encoding("base16", (string.digits, "abcdef"), "[0-9a-f]++"),
    Encoding("base16", (string.digits, "ABCDEF"), "[0-9A-F]++"),
    Encoding(
        "base32", (string.ascii_uppercase, "234567"), "[A-Z]*+[2-7]++[A-Z][A-Z2-7]*+"
    ),
    Encoding(
        "base36",
        (string.digits, string.ascii_uppercase),
        "(?:[A-Z]*+[0-9]++){3}[A-Z0-9]*+",
    ),
    Encoding(
        "base36",
        (string.digits, string.ascii_lowercase),
        "(?:[a-z]*+[0-9]++){3}[a-z0-9]*+",
    ),
    Encoding("base62", _ALPHANUMERIC, "[A-Za-z0-9]++"),
    Encoding("base64", (*_ALPHANUMERIC, "+/"), "[A-Za-z0-9+/]++"),
)
# Chebyshev fit of the complementary error function, with a relative error below 1.2e-7 everywhere.
_ERFC_COEFFICIENTS = (
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def two_sided_normal_tail(z: Column) -> Column:
    """Return the two-sided standard normal tail probability of ``z``, or 1 if ``z`` is null."""

    def erfc(x: Column) -> Column:
        t = 1 / (1 + x / 2)
        return t * exp(
            reduce(lambda acc, c: c + t * acc, reversed(_ERFC_COEFFICIENTS), lit(0.0))
            - x * x
        )

    return least(let(F.abs(z) / math.sqrt(2), erfc), lit(1.0))


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)

    def upper_tail(z: Column) -> Column:
        return let(
            two_sided_normal_tail(z) / 2,
            lambda tail: when(z >= 0, tail).otherwise(1 - tail),
        )

    return let(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance),
        upper_tail,
    )


def uniformity_test(token: Column, bins: Column) -> Column:
    """Return the chi-squared p-value of the token's character counts in ``bins``, strings that partition its alphabet."""
    expected_per_symbol = length(token) / length(array_join(bins, ""))

    def compute_statistic(rate: Column) -> Column:
        def chi_squared_term(bin_chars: Column) -> Column:
            observed = length(token) - length(
                call_function("translate", token, bin_chars, lit(""))
            )
            return F.pow(observed - rate * length(bin_chars), 2) / (
                rate * length(bin_chars)
            )

        return _array_sum(transform(bins, chi_squared_term))

    return chi_squared_tail(
        let(expected_per_symbol, compute_statistic), F.size(bins) - 1
    )


def _sum_adjacent_products(values: Column) -> Column:
    return _array_sum(
        transform(
            values, lambda value, i: when(i > 0, value * values[i - 1]).otherwise(0.0)
        )
    )


def runs_test(scores: Column) -> Column:
    """Return the Wald-Wolfowitz p-value for runs of symbols in the lower and upper half of the alphabet."""
    n = F.size(scores).cast("double")

    def z_score(signs: Column) -> Column:
        runs = 1 + (n - 1 - _sum_adjacent_products(signs)) / 2
        expected = 1 + (n * n - F.pow(_array_sum(signs), 2)) / (2 * n)
        variance = let(
            expected, lambda mean: try_divide((mean - 1) * (mean - 2), n - 1)
        )
        return try_divide(runs - expected, sqrt(variance))

    return two_sided_normal_tail(
        let(transform(scores, lambda score: signum(score)), z_score)
    )


def serial_test(scores: Column) -> Column:
    """Return the p-value of the lag-1 autocorrelation of the standardized symbol scores."""
    return two_sided_normal_tail(
        try_divide(_sum_adjacent_products(scores), sqrt(F.size(scores) - 1))
    )


def _joint_p_value(test_results: Column) -> Column:
    """Combine p-values by Fisher's method, with Brown's correction for the dependent runs and serial tests."""
    statistic = -2 * log(
        greatest(
            test_results["p_uniform"]
            * test_results["p_runs"]
            * test_results["p_serial"],
            lit(MIN_P_VALUE),
        )
    )
    return chi_squared_tail(statistic / VARIANCE_INFLATION, lit(6 / VARIANCE_INFLATION))


def randomness_battery(token: Column) -> Column:
    """Return a struct of the token's ``encoding``, ``p_uniform``, ``p_runs``, ``p_serial`` and joint ``p_value``.

    A small p-value means that the token has more structure than chance explains. The token must consist of
    letters, digits and ``+/-_``; the URL-safe ``-_`` are normalized to ``+/``.
    """

    def infer_encoding_and_test(text: Column) -> Column:
        matches = (
            when(text.rlike(f"^{encoding.shape}$"), encoding.as_struct())
            for encoding in ENCODINGS
        )
        return let(
            coalesce(*matches), lambda encoding: _run_test_battery(text, encoding)
        )

    return let(translate(token, "-_", "+/"), infer_encoding_and_test)


def _run_test_battery(token: Column, encoding: Column) -> Column:
    def compute_p_values(alphabet: Column) -> Column:
        size = length(alphabet)
        # Standardize each symbol's position in the alphabet to mean 0 and variance 1 under uniformity.
        scores = transform(
            split(token, ""),
            lambda c: (position(c, alphabet) - (size + 1) / 2)
            / sqrt((size * size - 1) / 12),
        )
        # Bias shows per class in short tokens and per symbol in long ones, so test both with a Bonferroni correction.
        binnings = array(encoding["classes"], split(alphabet, ""))
        min_p = array_min(
            transform(binnings, lambda bins: uniformity_test(token, bins))
        )
        p_uniform = least(2 * min_p, lit(1.0))
        return let(
            scores,
            lambda bound_scores: struct(
                encoding["name"].alias("encoding"),
                p_uniform.alias("p_uniform"),
                runs_test(bound_scores).alias("p_runs"),
                serial_test(bound_scores).alias("p_serial"),
            ),
        )

    test_results = let(array_join(encoding["classes"], ""), compute_p_values)
    return let(
        test_results,
        lambda results: results.withField("p_value", _joint_p_value(results)),
    )
