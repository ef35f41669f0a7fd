"""Column expressions over dense vectors stored as ``array<float|double>``.

These are for per-row work (a norm, a cosine between two given vectors). All-pairs
scoring does not use them: it runs in the blocked kernel of ``operators.kernel``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(v: Column) -> Column:
    return F.transform(v, lambda x: x.cast("double"))


def dot(a: Column, b: Column) -> Column:
    """Dot product in double; null if either side is null."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit(v: Column, n: Column | None = None) -> Column:
    """Scale to unit length in double; a zero vector stays all zeros."""
    n = norm(v) if n is None else n
    return F.when(n > 0, F.transform(v, lambda x: x.cast("double") / n)).otherwise(
        F.transform(v, lambda x: F.lit(0.0)))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors; 0 when either is all zeros."""
    na, nb = norm(a), norm(b)
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb)).otherwise(F.lit(0.0))


def is_zero(v: Column) -> Column:
    return F.forall(v, lambda x: x == 0)
