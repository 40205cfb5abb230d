"""Small helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def pushdown_barrier(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every downstream filter that uses it.

    Filters are not pushed below a generator. Spark allows one generator per ``select`` or ``withColumn``.
    """
    return F.explode(F.array(expr))


def cast_money(amount: Column) -> Column:
    """Cast a monetary total to a maximum-precision decimal with two decimal places."""
    return amount.cast("decimal(38,2)")
