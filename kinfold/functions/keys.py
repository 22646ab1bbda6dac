"""Column expressions for filtering, hashing and aggregating keys."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinfold.functions.names import quote_identifier


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def null_as_false(condition: Column) -> Column:
    """Coalesce null to false, so that the condition and its negation together cover every row."""
    return F.coalesce(condition, F.lit(False))


def isin_integers(column_name: str, values: Collection[int]) -> Column:
    """Build an IN predicate for many integers, avoiding the per-value JVM calls that `isin` makes."""
    if not values:
        return F.lit(False)
    return F.expr(
        f"{quote_identifier(column_name)} IN ({', '.join(f'{value:d}' for value in values)})"
    )


def hash_bucket(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def parse_digits(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a BIGINT, returning null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def key_sum(key: Column) -> Column:
    """Sum the non-null keys as a control total, using a decimal wide enough to avoid overflow."""
    return F.coalesce(F.sum(key.cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)")


def unit_hash(key: Column, salt: int) -> Column:
    """Hash each key to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), key), 11) / float(1 << 53)
