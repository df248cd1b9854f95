"""Price and volume expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_price(c: Column | str, numeric: str = "double") -> Column:
    """A price as DOUBLE (default) or 32-bit FLOAT; junk becomes NULL."""
    return _col(c).try_cast("float" if numeric == "float" else "double")


def cast_volume(c: Column | str, numeric: str = "double") -> Column:
    """Volume as BIGINT, exact past 2^24; FLOAT only when 32-bit values are asked for."""
    return _col(c).try_cast("float" if numeric == "float" else "bigint")


def _rounded_units(x: Column, decimals: int) -> Column:
    """x * 10^decimals rounded to an integer, half to even, judged on the exact
    binary value of x (not on its shortest decimal text).

    p = fl(x * 10^d) is off the true product by err, recovered exactly with a
    Veltkamp split of x (10^d is small enough to multiply both halves
    exactly). Only when p lands exactly on a half does err decide: above the
    tie rounds up, below rounds down, and a true tie goes to the even integer.
    """
    scale = float(10 ** decimals)
    p = x * F.lit(scale)
    c = x * F.lit(134217729.0)
    high = c - (c - x)
    low = x - high
    err = (high * F.lit(scale) - p) + low * F.lit(scale)
    k = F.floor(p)
    frac = p - k
    tie_up = F.when(err > 0, F.lit(True)).when(err < 0, F.lit(False)).otherwise(F.pmod(k, F.lit(2)) == 1)
    return (F.when(frac > 0.5, k + 1)
            .when(frac < 0.5, k)
            .otherwise(F.when(tie_up, k + 1).otherwise(k)))


def format_prices(c: Column | str, decimals: int = 3) -> Column:
    """Text with comma thousands separators, rounded half-even from the exact
    binary value (1234.5 -> '1,234.500', 0.0625 -> '0.062', 0.0005 -> '0.001'
    since that double lies just above the tie)."""
    return F.format_number(round_prices(c, decimals), decimals)


def round_prices(c: Column | str, decimals: int = 3) -> Column:
    """Round to ``decimals`` places, half to even on the exact binary value,
    kept numeric.

    ``round``/``bround`` and ``format_number`` round the shortest decimal text
    of a double, so 0.0005 (stored just above the tie) would go down; this
    rounds what is stored. Non-finite values pass through, and so do those too
    large to have decimals.
    """
    x = _col(c).cast("double")
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(float(1 << 52)))
    units = _rounded_units(x, decimals)
    return F.when(finite, units.cast("double") / F.lit(float(10 ** decimals))).otherwise(x)
