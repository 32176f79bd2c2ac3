"""Small column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    x = _col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))))


def keyed_uniform(seed: int, tag: str, *keys) -> Column:
    """A repeatable uniform in (0, 1) from a seed, a purpose tag and row keys.

    The first 13 hex digits of the md5 of ``seed|tag|key...`` give 52 random
    bits; the value never depends on partitioning or row order.
    """
    parts = [F.lit(str(seed)), F.lit(tag)] + [_col(k).cast("string") for k in keys]
    h = F.md5(F.concat_ws("|", *parts))
    return (F.conv(F.substring(h, 1, 13), 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def dot(a, b) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def l2_norm(a) -> Column:
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, v: acc + v * v))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def month_number(c) -> Column:
    """The month ordinal ``year*12 + month``."""
    x = _col(c)
    return F.year(x) * 12 + F.month(x)
