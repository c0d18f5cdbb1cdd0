"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_up(c: Column, scale: int, dtype: T.DecimalType) -> Column:
    """Round a decimal half up (Spark's ``round`` on decimals) to ``dtype``."""
    return F.round(c, scale).cast(dtype)


def exact_above_mean(value: Column, count: Column, total: Column, factor: int = 1, inclusive: bool = False) -> Column:
    """``value >= factor * (total / count)`` without dividing.

    Comparing ``value * count`` with ``factor * total`` keeps decimals exact,
    so a value equal to the mean is never misjudged by a rounded quotient.
    ``count`` must be positive.
    """
    left = value * count.cast(T.DecimalType(20, 0))
    right = total * F.lit(factor).cast(T.DecimalType(10, 0)) if factor != 1 else total
    return left >= right if inclusive else left > right


def station_number(code: Column) -> Column:
    """Number written after the first '-' of a station code, as an int.

    Null unless everything after the first '-' is decimal digits
    ('E07-0123' gives 123; leading zeros are ignored).
    """
    digits = F.regexp_extract(code, r"^[^-]*-([0-9]+)$", 1)
    return F.when(digits != "", digits).try_cast(T.IntegerType())


def with_fraction_key(df: DataFrame, numerator: str, denominator: str, key: str, blocks: int = 3) -> DataFrame:
    """``df`` plus a struct ``key`` that orders rows exactly by ``numerator / denominator``.

    ``numerator`` is a whole-number decimal, ``denominator`` a positive whole
    number, and the quotient's integer part must fit in a long.  The key holds the integer part and ``blocks`` blocks of 18
    decimal digits, each from exact integer division (truncating toward zero,
    so every block carries the sign of the quotient).  Two different
    quotients with denominators below 2^63 differ by more than 10^-38, so
    three blocks (54 digits) always separate them, while a 38-digit decimal
    quotient may not.
    """
    n, d = f"_{key}_n", f"_{key}_d"
    out = df.withColumn(n, F.col(numerator).cast("decimal(38,0)")).withColumn(d, F.col(denominator).cast("decimal(38,0)"))
    parts = []
    out = out.withColumn(f"_{key}_0", F.expr(f"`{n}` div `{d}`"))
    out = out.withColumn(f"_{key}_r", F.col(n) - F.col(f"_{key}_0") * F.col(d))
    parts.append(f"_{key}_0")
    for i in range(1, blocks + 1):
        scaled = F.col(f"_{key}_r") * F.lit(10 ** 18).cast("decimal(19,0)")
        out = out.withColumn(f"_{key}_s", scaled)
        out = out.withColumn(f"_{key}_{i}", F.expr(f"`_{key}_s` div `{d}`"))
        out = out.withColumn(f"_{key}_r", F.col(f"_{key}_s") - F.col(f"_{key}_{i}") * F.col(d))
        parts.append(f"_{key}_{i}")
    out = out.withColumn(key, F.struct(*[F.col(c).alias(f"b{j}") for j, c in enumerate(parts)]))
    return out.drop(n, d, f"_{key}_r", f"_{key}_s", *parts)
