"""General-purpose building blocks for column expressions."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[ColumnOrName]) -> Column:
    """Explode each input row into one output row per struct."""
    return F.inline(F.array(*structs))


def with_pushdown_barrier(**fields: ColumnOrName) -> Column:
    """Project expensive columns so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions into it. It
    cannot do that with the output of a generator.
    """
    return explode_structs([named_struct(**fields)])


def lookup(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, or to null if the code is unknown."""
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.try_element_at(label_map, code)


def div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide with SQL ``div``, which truncates towards zero without using floating point."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, NaN does not count as missing."""
    return all_of(F.isnotnull(name) for name in col_names)


def is_false_or_null(condition: Column) -> Column:
    """Check whether the condition is false or null."""
    return ~condition.eqNullSafe(True)


def isin_tuples(col_names: Sequence[str], values: Iterable[Sequence[object]]) -> Column:
    """Build a multi-column IN predicate. The value tuples must not contain nulls.

    Columns are compared individually, not as a struct, to allow partition and row group pruning.
    """
    first_col, *other_cols = col_names
    tails_by_head = defaultdict(list)
    for head, *tail in sorted(values):
        tails_by_head[head].append(tail)
    if not other_cols:
        return F.col(first_col).isin(list(tails_by_head))
    predicates = (
        (F.col(first_col) == head) & isin_tuples(other_cols, tail)
        for head, tail in tails_by_head.items()
    )
    return reduce(operator.or_, predicates, F.lit(False))
