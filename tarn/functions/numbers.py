"""Numeric string parsing and decimal arithmetic.

A decimal number is an optional sign, ASCII digits with an optional decimal point and an optional exponent,
with optional surrounding spaces. Any other string (`N/A`, `NaN`, `1,234.50`) parses as null.

Totals are computed in decimals rather than doubles, so they don't depend on the order in which
partitions are aggregated, equal totals tie exactly, and rounding applies to the exact value. A value that exceeds
the decimal's precision or scale is stored in a fallback double, so none is lost or rounded early. The
functions return SQL text so that DataFrame code and catalog views share one definition.
"""

from __future__ import annotations

from typing import NamedTuple

# Casts validate numeric syntax but also accept tabs, `NaN`, `1d` and non-ASCII digits; this pattern rejects those.
# An explicit list of digits matches faster than a character range.
NUMERIC_CHARS_PATTERN = r"\A[0123456789. +eE-]+\z"
_PLAIN_DECIMAL_PATTERN = (
    r"\A *+[+-]?+[0123456789]{0,20}+(?:\.[0123456789]{0,8}+0*+)?+ *+\z"
)

# Both types leave enough headroom to sum ten billion maximum values within Spark's maximum decimal precision.
DECIMAL_TYPE = "DECIMAL(28, 8)"
PRODUCT_DECIMAL_TYPE = "DECIMAL(28, 16)"


class Number(NamedTuple):
    """A number represented as the sum of two SQL expressions: a decimal `exact` and a nullable fallback double `rest`.

    `exact` is null if the number is missing. An unaggregated value uses only one part; if it uses `rest`, `exact` is 0.
    """

    exact: str
    rest: str = "double(NULL)"

    @staticmethod
    def named(name: str) -> Number:
        """Return a `Number` that references the columns `<name>` and `<name>_rest`."""
        return Number(name, f"{name}_rest")

    def select_as(self, name: str) -> tuple[str, ...]:
        """Return select expressions that alias both parts to the columns referenced by `named`."""
        return tuple(
            f"{part} AS {alias}" for part, alias in zip(self, Number.named(name))
        )

    @property
    def real(self) -> str:
        """SQL that combines both parts into a single double."""
        return f"(double({self.exact}) + coalesce({self.rest}, 0))"

    @property
    def sum(self) -> Number:
        """The sum across rows, aggregating each part separately."""
        return Number(f"sum({self.exact})", f"sum({self.rest})")


def parse_decimal(text: str, data_type: str) -> str:
    """Return SQL that parses `text` as the decimal `data_type`, rounding half away from zero; null on overflow."""
    # A decimal cast would fully expand the exponent, so exponents over three digits are parsed via a double.
    pattern = r"\A[0123456789. +-]+(?:\z|[eE][+-]?0*[0-9][0-9]?[0-9]? *\z)"
    return f"IF({text} RLIKE r'{pattern}', try_cast({text} AS {data_type}), try_cast({double(text)} AS {data_type}))"


def double(text: str) -> str:
    """Return SQL that parses `text` as a double, or null if it is invalid or not finite."""
    parsed = f"CASE WHEN {text} RLIKE r'{NUMERIC_CHARS_PATTERN}' THEN try_cast({text} AS DOUBLE) END"
    return f"nullif(nullif({parsed}, double('Infinity')), double('-Infinity'))"


def select_number(text: str, name: str) -> tuple[str, ...]:
    """Return select expressions that parse `text` into `Number.named(name)` without rounding.

    Nearly all values are plain decimals and are cast directly. A helper column holds any other value as a double,
    or NaN if it isn't numeric. Aliasing it keeps the generated code small enough for the JVM to compile.
    """
    double_col = f"_{name}_real"
    parsed = (
        f"IF({text} RLIKE r'{NUMERIC_CHARS_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    )
    fallback = f"IF({text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}', NULL, coalesce({parsed}, double('NaN')))"
    is_finite = f"abs({double_col}) < double('Infinity')"
    as_decimal = f"try_cast({double_col} AS {DECIMAL_TYPE})"
    exact = f"""CASE WHEN {double_col} IS NULL THEN try_cast({text} AS {DECIMAL_TYPE})
                     WHEN {is_finite} THEN IF({as_decimal} = {double_col}, {as_decimal}, 0) END"""
    rest = f"IF({is_finite} AND NOT {as_decimal} <=> {double_col}, {double_col}, NULL)"
    return f"{fallback} AS {double_col}", *Number(exact, rest).select_as(name)


def product(left: Number, right: Number) -> Number:
    """Multiply two unaggregated values, preserving all sixteen decimal places."""
    # Spark reduces the scale to six when multiplying high-precision decimals, so downcast the factors first.
    factors = (
        f"try_cast({operand.exact} AS DECIMAL(18, 8))" for operand in (left, right)
    )
    decimal_product = f"try_cast({' * '.join(factors)} AS {PRODUCT_DECIMAL_TYPE})"
    exact = f"coalesce({decimal_product}, IF({left.exact} IS NULL OR {right.exact} IS NULL, NULL, 0))"
    return Number(
        exact,
        f"IF({decimal_product} != 0, NULL, nullif({left.real} * {right.real}, 0))",
    )


def quotient(
    dividend: Number,
    divisor: Number,
    scale: int = 1,
    counts: tuple[str, str] | None = None,
) -> str:
    """Return SQL for `scale` * `dividend` / `divisor` as a double, safe to round to cents or compare with an integer.

    With `counts`, the operands are sums over that many values, and their means are divided. A zero divisor gives null.

    Decimals are divided exactly and truncated to three places, which never crosses a rounding midpoint or a positive
    threshold. Falls back to doubles if an operand has a `rest` or the quotient is too large to keep three places.
    """
    numerator = f"try_multiply({dividend.exact}, {100_000 * scale})"
    denominator = f"try_multiply({divisor.exact}, 100)"
    double_quotient = f"try_divide({dividend.real}, {divisor.real}) * {scale}"
    if counts:
        # The sums are scaled by at least 100, so the six decimal places Spark keeps in these products are enough.
        numerator = f"try_multiply({numerator}, {counts[1]})"
        denominator = f"try_multiply({denominator}, {counts[0]})"
        double_quotient = f"{double_quotient} * try_divide({counts[1]}, {counts[0]})"
    is_exact = f"{dividend.rest} IS NULL AND {divisor.rest} IS NULL AND abs({double_quotient}) < 1e12"
    return f"coalesce(IF({is_exact}, ({numerator} div nullif({denominator}, 0)) / 1000, NULL), {double_quotient})"


def round_double(value: str) -> str:
    """Return SQL that rounds a double half away from zero to two decimal places."""
    return f"round({value}, 2)"


def round_to_cents(value: Number) -> str:
    """Return SQL that rounds `value` half away from zero to two decimal places, as a double."""
    return f"IF({value.rest} IS NULL, double(round({value.exact}, 2)), round({value.real}, 2))"


def whole(value: Number) -> str:
    """Return SQL that rounds `value` half away from zero to a bigint, clamped to the bigint range."""
    exact = f"IF({value.rest} IS NULL, try_cast(round({value.exact}) AS BIGINT), NULL)"
    return f"coalesce({exact}, floor(round({value.real})))"


def rounded_percent(part: Number, total: Number) -> str:
    """Return SQL for 100 * `part` / `total`, rounded to two decimal places."""
    return round_double(quotient(part, total, 100))


def magnitude_bucket(value: str, splits: int = 1) -> str:
    """Return SQL for a log-scale bucket id that is non-decreasing in `value`; nulls get the highest id.

    Bucket width is 0.1% of the value, so amounts under 10^20 span 92,000 buckets and all doubles 1.5 million.
    That bound lets ranks and quantiles be computed per bucket instead of in a single sorted partition.
    `splits` divides the bucket width by that factor.
    """
    as_double = f"CAST({value} AS DOUBLE)"
    steps = 1000 * splits
    return f"coalesce(try_cast(signum({as_double}) * least(log1p(abs({as_double})), 710) * {steps} AS BIGINT), {1000 * steps})"


def assign_tier(value: str, tiers: dict[float, str], default: str) -> str:
    """Return SQL for the label of the highest tier cutoff that `value` meets, or `default` if below all or null."""
    cases = " ".join(
        f"WHEN {value} >= {cutoff} THEN '{tiers[cutoff]}'"
        for cutoff in sorted(tiers, reverse=True)
    )
    return f"CASE {cases} ELSE '{default}' END"
