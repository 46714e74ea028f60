"""Decimal-exact arithmetic on amounts that are stored as doubles.

Each amount is treated as the decimal it prints as. Floating-point sums depend on row order, and
therefore on partitioning, so a tie can round to the wrong cent. Casting every value to decimal is
exact, but makes an aggregation about three times as slow. These functions use integer or
floating-point arithmetic wherever that provably gives the decimal result, and fall back to decimals
for the remaining values. Ties are always rounded away from zero.

Amounts below a trillion are evaluated to 18 decimal places. In a sum, the first six places are
exact for trillions of rows, and the rest for thousands of rows that have such digits. Even a sum
too large for a double to represent its cents includes every component of every value. No input
value causes a job to fail.

Every column operator is a JVM call, so large expressions are cached per column name.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import cache, reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.columns import ColumnOrName, as_column, div, named_struct
from meterlake.schema import to_ddl

_MICRO = Decimal("0.000001")
_ATTOS_PER_UNIT = 1e18
_SUM_STATE_FIELDS = {
    "units": "double",
    "vast_units": "double",
    "micros": "bigint",
    "attos": "double",
    "n": "bigint",
}

SUM_STATE_TYPE = f"struct<{to_ddl(_SUM_STATE_FIELDS)}>"


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def sum_state(name: str, over: WindowSpec | None = None) -> Column:
    """Aggregate the finite values of a column into a mergeable sum state.

    Each value is split into three integers: whole ``units``, the remaining ``micros`` (1e-6), and
    the remaining ``attos`` (1e-18). Integer sums are exact in any order. The state is a struct of
    the three sums and the value count ``n``. Units of values with a magnitude of a billion or more
    are summed separately in ``vast_units``, so an outlier cannot cause precision loss in the rest.
    """
    aggregates = _sum_state_aggregates(name)
    if over is not None:
        aggregates = {
            field: aggregate.over(over) for field, aggregate in aggregates.items()
        }
    return named_struct(**aggregates)


@cache
def merged(tallies: str) -> Column:
    """Merge a column of sum states into a single state."""
    return named_struct(
        **{field: F.sum(f"{tallies}.{field}") for field in _SUM_STATE_FIELDS}
    )


def negate_state(tallied: str) -> Column:
    """Negate a sum state, so that merging the result retracts the original values."""
    return named_struct(
        **{field: -F.col(f"{tallied}.{field}") for field in _SUM_STATE_FIELDS}
    )


@cache
def total(tallied: str) -> Column:
    """Return the total of a sum state, rounded to cents, or null if the state is empty."""
    return _total_from_state(F.col(tallied))


@cache
def mean(tallied: str) -> Column:
    """Return the mean of a sum state to two decimal places, or null if the state is empty."""
    return _mean_from_state(F.col(tallied))


def exact_sum(name: str) -> Column:
    """Aggregate a column directly to its :func:`total`, when the sum state is not needed."""
    return _total_from_state(sum_state(name))


def exact_mean(name: str) -> Column:
    """Aggregate a column directly to its :func:`mean`, when the sum state is not needed."""
    return _mean_from_state(sum_state(name))


def ratio(
    part: ColumnOrName, whole: ColumnOrName, places: int = 2, per: int = 1
) -> Column:
    """Return ``per * part / whole`` for integers or decimals, rounded; null if ``whole`` is zero.

    Spark's decimal division already rounds, so rounding its result would cause double rounding.
    Truncating the quotient at one extra decimal place instead preserves the rounding direction.
    """
    scale_factor = 10 ** (places + 1)
    scaled_divisor = as_column(whole) * (Decimal(1) / (scale_factor * per))
    return F.round(div(part, F.nullifzero(scaled_divisor)), -1) / float(scale_factor)


def percent(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """Return ``100 * part / whole`` for integers or decimals, rounded; null if ``whole`` is zero."""
    return ratio(part, whole, places, per=100)


@cache
def percent_of_totals(part: str, whole: str) -> Column:
    """Return one sum state's total as a percentage of another's, or null if either is empty."""
    decimal_sums = {name: _decimal_sum(F.col(name)) for name in (part, whole)}
    double_sums = {
        name: F.coalesce(decimal_sums[name], _approx_sum(F.col(name)))
        for name in decimal_sums
    }
    approx = 100 * F.try_divide(double_sums[part], double_sums[whole])
    return F.coalesce(
        F.when(F.abs(approx) < 1e12, percent(decimal_sums[part], decimal_sums[whole])),
        approx,
    )


def quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two finite doubles and round to two decimal places. The divisor must not be zero."""
    precise = ratio(_to_decimal(dividend), _to_decimal(divisor))
    return _round_to_cents(as_column(dividend) / as_column(divisor), precise)


def row_sum(terms: Sequence[ColumnOrName]) -> Column:
    """Sum up to nine finite doubles within a row and round to cents."""
    precise = F.round(_add(map(_to_decimal, terms)), 2).cast("double")
    return _round_to_cents(_add(map(as_column, terms)), precise)


def weighted_sum_sign(**weights: int | Column) -> Column:
    """Return the sign of a weighted sum of double columns.

    For example, ``weighted_sum_sign(a=5, b=-1)`` compares ``5a`` with ``b``. Weights must be
    integers between -128 and 127.
    """
    factors = {name: F.lit(weight).cast("tinyint") for name, weight in weights.items()}
    terms = [factor * F.col(name) for name, factor in factors.items()]
    approx = _add(terms)
    precise = _add(factor * _to_decimal(name) for name, factor in factors.items())
    is_near_zero = F.abs(approx) < 1e-12 * _add(map(F.abs, terms))
    return F.coalesce(F.when(is_near_zero, F.signum(precise)), F.signum(approx))


@cache
def _sum_state_aggregates(name: str) -> dict[str, Column]:
    value = finite_or_null(F.col(name).cast("double"))
    units = F.rint(value)
    micros = F.rint((value - units) * 1e6).cast("int")
    # Below a billion a double resolves millionths, so a multiple of 1e-6 has no further digits.
    is_large = F.abs(value) >= 1e9
    has_more_digits = is_large | (F.rint(value * 1e6) / 1e6 != value)
    remainder = _to_decimal(value) - _to_decimal(units) - micros * _MICRO
    attos = F.when(has_more_digits, F.rint(remainder.cast("double") * _ATTOS_PER_UNIT))
    return {
        "units": F.sum(F.when(is_large, 0.0).otherwise(units)),
        "vast_units": F.sum(F.when(is_large, units)),
        "micros": F.sum(micros),
        "attos": F.sum(attos),
        "n": F.count(value),
    }


def _total_from_state(tallied: Column) -> Column:
    return F.coalesce(
        F.round(_decimal_sum(tallied), 2).cast("double"), _approx_sum(tallied)
    )


def _mean_from_state(tallied: Column) -> Column:
    count = tallied.getField("n")
    approx = F.try_divide(_approx_sum(tallied), count)
    # A larger mean, scaled to thousandths, would overflow the integer division.
    return F.coalesce(
        F.when(F.abs(approx) < 1e15, ratio(_decimal_sum(tallied), count)), approx
    )


def _decimal_sum(tallied: Column) -> Column:
    """Return a state's sum as a decimal, or null if it is empty or exceeds 18 integer digits."""
    units, large_units, micros, attos, count = map(tallied.getField, _SUM_STATE_FIELDS)
    total_units = _add(
        term.try_cast("decimal(18, 0)") for term in (units, F.zeroifnull(large_units))
    )
    units_and_micros = F.when(count > 0, total_units + micros * _MICRO).try_cast(
        "decimal(25, 6)"
    )
    return units_and_micros + _to_decimal(F.zeroifnull(attos) / _ATTOS_PER_UNIT)


def _approx_sum(tallied: Column) -> Column:
    units, large_units, micros, _, count = map(tallied.getField, _SUM_STATE_FIELDS)
    return F.when(count > 0, units + micros / 1e6 + F.zeroifnull(large_units))


def _to_decimal(value: ColumnOrName) -> Column:
    """Cast a double to the decimal it prints as, or to null if it is non-finite or too large."""
    return as_column(value).try_cast("decimal(30, 18)")


def _round_to_cents(approx: Column, precise: Column) -> Column:
    """Round ``approx`` to cents, using ``precise`` near ties, where floating-point error matters."""
    cents = approx * 100
    is_safe_to_round = F.abs(cents - F.rint(cents)) < 0.499
    return F.when(is_safe_to_round, F.rint(cents) / 100).otherwise(
        F.coalesce(precise, approx)
    )


def _add(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)
