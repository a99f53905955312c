"""Column expressions: dating files, rounding, category ids.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.labels import TOP_LEVEL_SPAN

# A regular daily file is named daily_prices_YYYYMMDD.csv.
DAILY_FILE_PATTERN = r"^daily_prices_[0-9]{8}\.csv$"
# Hive-style day directory holding the file: .../dt=YYYYMMDD/<file name>.
_DAY_DIRECTORY_PATTERN = r"^dt=[0-9]{8}$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Last segment of an object key or path.

    ``substring_index`` finds it in one backward scan; an end-anchored regex
    would retry from every position and costs several times more per row.
    """
    return F.substring_index(_col(path), "/", -1)


def is_daily_file(path: Column | str) -> Column:
    """True when the key's last segment is a regular daily file name."""
    return file_name(path).rlike(DAILY_FILE_PATTERN)


def directory_day_text(path: Column | str) -> Column:
    """Eight digits of the ``dt=YYYYMMDD`` directory holding the file, real date or not; NULL if absent."""
    p = _col(path)
    parent = F.substring_index(F.substring_index(p, "/", -2), "/", 1)
    return F.when(p.contains("/") & parent.rlike(_DAY_DIRECTORY_PATTERN), F.substring(parent, 4, 8))


def directory_day(path: Column | str) -> Column:
    """Date of the ``dt=YYYYMMDD`` directory holding the file; NULL if absent or impossible."""
    return F.try_to_date(directory_day_text(path), "yyyyMMdd")


def file_name_day(path: Column | str) -> Column:
    """Date in a ``daily_prices_YYYYMMDD.csv`` file name; NULL if the name or date is bad."""
    name = file_name(path)
    digits = F.when(name.rlike(DAILY_FILE_PATTERN), F.substring(name, 14, 8))
    return F.try_to_date(digits, "yyyyMMdd")


def finite_positive(x: Column | str) -> Column:
    """True for a non-null, finite value above zero (NaN > 0 is true in Spark)."""
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < F.lit(float("inf")))


def round_half_even(x: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even, as NumPy does.

    ``bround`` works on the exact decimal expansion of the double and so
    disagrees with NumPy on values such as 2.00005; scaling and ``rint``
    matches NumPy's rounding of the scaled double.
    """
    scale = float(10**places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def top_category_id(category_id: Column | str) -> Column:
    """Top-level ancestor id encoded in a category id: ``id div 1000000 * 1000000``.

    ``id - id % span`` is the same integer division (truncating toward zero)
    without leaving long arithmetic.
    """
    c = _col(category_id)
    return c - c % F.lit(TOP_LEVEL_SPAN)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Division giving NULL for a zero denominator instead of raising under ANSI mode."""
    return F.try_divide(numerator, denominator)


def month_key(dt: Column | str) -> Column:
    """YYYYMM partition key of a date."""
    d = _col(dt)
    return F.year(d) * 100 + F.month(d)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
