"""Quote lines: dating, validation and the daily merge into one price per SKU.

A raw quote table holds one row per data line of a daily CSV file. A line is
identified by ``(source_file, line_no)``; rows repeating that pair are copies
of one line and count once. The day of a line comes from its file's key, never
from the free-text ``change_date`` the feed writes.

Scale notes. The merge moves each line once, to the task of its ``(dt,
product_id)``. There, lines are sorted, so copies stand side by side and are
dropped in passing, and the daily merge needs no second shuffle. Nearly all lines are
distinct, so looking for copies before the shuffle would only hold a whole input split in
memory. The largest group is what one SKU is quoted on one day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import (
    directory_day,
    file_name_day,
    finite_positive,
    is_daily_file,
    round_half_even,
)
from pricelens.operators.materialize import reusable

LINE_KEY = ["source_file", "line_no"]
# Reasons a raw line is rejected, in the order they are tested.
REJECT_REASONS = ["bad_file", "null_product_id", "bad_price", "negative_volume"]


def dated_files(quotes: DataFrame, dating: str = "directory") -> DataFrame:
    """One row per distinct ``source_file`` with its ``dt`` and ``file_ok``.

    ``dating='directory'`` dates a file by its ``dt=YYYYMMDD`` folder and
    requires a regular daily file name; ``dating='file_name'`` dates it by the
    digits of ``daily_prices_YYYYMMDD.csv`` and ignores the folder. Files with
    impossible dates get a NULL ``dt`` and ``file_ok = false``.
    """
    if dating == "directory":
        dt = directory_day("source_file")
        ok = is_daily_file("source_file") & dt.isNotNull()
    elif dating == "file_name":
        dt = file_name_day("source_file")
        ok = dt.isNotNull()
    else:
        raise ValueError(f"unknown dating {dating!r}")
    # Two aggregations: the first collapses lines to files (map-side, cheap per
    # line); the second parses each key once. Its attributes are aggregate
    # outputs, so Catalyst cannot rewrite a filter on them in terms of
    # source_file and push the parsing back onto every line through the join,
    # and the summed line count keeps the first aggregation from being
    # folded into the second.
    per_file = quotes.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.groupBy("source_file").agg(
        F.first(dt).alias("dt"),
        F.first(F.coalesce(ok, F.lit(False))).alias("file_ok"),
        F.sum("lines").alias("lines"),
    )


def dated_lines(quotes: DataFrame, dating: str = "directory") -> DataFrame:
    """Add ``dt`` and ``file_ok`` (see :func:`dated_files`) to raw quote lines.

    The day and validity depend only on the file key, so they are worked out
    once per distinct file and joined back: a file holds thousands of lines,
    and parsing the key per line would cost more than the rest of the merge.
    The file table is a few bytes per file and is broadcast. Left to measure it first,
    the planner would shuffle all lines by file meanwhile; and a file with a
    third of all lines is never gathered into one task.
    """
    files = dated_files(quotes, dating).drop("lines")
    return quotes.join(F.broadcast(files), "source_file", "left").withColumn(
        "file_ok", F.coalesce(F.col("file_ok"), F.lit(False))
    )


def number_files(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """``lines`` with the place of ``source_file`` among all files of ``quotes``, in order, instead of its name.

    The daily merge only compares files, and a number takes far less room than a
    key in every line that it holds and moves. The table of numbers, a row per file, is materialised so
    that a file has one number throughout.
    """
    files = quotes.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines")).orderBy("source_file")
    numbers = reusable(files.select("source_file", F.monotonically_increasing_id().alias("file_number")), small=True)
    return lines.join(F.broadcast(numbers), "source_file").drop("source_file").withColumnRenamed("file_number", "source_file")


def usable_line(c_product_id: Column | None = None, c_price: Column | None = None) -> Column:
    """Predicate of a line usable for pricing: a product id and a finite positive price."""
    pid = F.col("product_id") if c_product_id is None else c_product_id
    price = F.col("price") if c_price is None else c_price
    return pid.isNotNull() & finite_positive(price)


def kept_lines(quotes: DataFrame, dating: str = "directory") -> DataFrame:
    """Lines that feed the daily merge, still with their copies.

    Keeps lines of well-named files with a real date, a product id and a
    finite positive price.
    """
    return dated_lines(quotes, dating).where(F.col("file_ok") & usable_line()).drop("file_ok")


def unique_lines(lines: DataFrame) -> DataFrame:
    """Collapse copies of a line to one row.

    ``lines`` holds the line key; rows equal in it are equal in every column, so
    plain distinct rows are distinct lines, and the planner can hash them.
    """
    return lines.distinct()


def drop_copies(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct ``lines``, of which those equal in ``key`` are in one task already.

    They are sorted by ``key`` and dropped in passing, so no task holds a table of its lines.
    """
    copies = Window.partitionBy(*key, *[c for c in lines.columns if c not in key]).orderBy(key[-1])
    return lines.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")


def lines_by_day(lines: DataFrame, distinct: bool = False, ranged: bool = False) -> DataFrame:
    """Distinct ``lines``, with all lines of a SKU's day in one task, so that merging them moves nothing.

    ``distinct`` says that there are no copies. ``ranged`` deals out ranges of days instead of
    hashes, for results that are written split by day or month.
    """
    key = ["dt", "product_id"]
    dealt = lines.repartitionByRange(*key) if ranged else lines.repartition(*key)
    return dealt if distinct else drop_copies(dealt, key)


def _first_non_null(c: str) -> Column:
    """First non-null value of ``c`` in line order."""
    order = F.when(F.col(c).isNotNull(), F.struct(*LINE_KEY))
    return F.min_by(c, order)


def _geometric_mean(price: str = "price") -> Column:
    return F.exp(F.avg(F.log(F.col(price))))


def _usable_volume() -> Column:
    v = F.col("sales_volume")
    return F.when(v >= 0, v)


def _stable_sum(value: Column, times: Column | None = None) -> Column:
    """Sum of ``value`` (times a whole number) that doesn't depend on the order of its parts.

    Prices have up to four decimals. Their ten-thousandths are whole numbers,
    which doubles add exactly; what other values have beyond them is added apart.
    """
    whole = F.rint(value * 10000)
    rest = value - whole / 10000
    if times is not None:
        whole, rest = whole * times, rest * times
    return F.sum(whole) / 10000 + F.sum(rest)


def daily_price_fact(lines: DataFrame, distinct: bool = False, ranged: bool = False) -> DataFrame:
    """The daily price fact: one row per ``(dt, product_id)``.

    ``price`` is the geometric mean of the day's distinct lines rounded to 4
    decimals (ties to even); ``category_id`` and ``name`` are each the first
    non-null value in ``(source_file, line_no)`` order. Input is
    :func:`kept_lines` output. For ``distinct`` and ``ranged`` see :func:`lines_by_day`.
    """
    lines = lines.select("dt", "product_id", "category_id", "name", "price", *LINE_KEY)
    return (
        lines_by_day(lines, distinct, ranged)
        .groupBy("dt", "product_id")
        .agg(
            _first_non_null("category_id").alias("category_id"),
            _first_non_null("name").alias("name"),
            round_half_even(_geometric_mean(), 4).alias("price"),
        )
    )


def daily_price_volume(lines: DataFrame) -> DataFrame:
    """Daily geometric-mean price with the day's quantity ``q``.

    ``q`` sums the non-negative volumes of the day's distinct lines, 0 when
    none remain. One pass gives both, so volume-weighted indices need no join
    between price and quantity.
    """
    return (
        lines_by_day(lines.select("dt", "product_id", "price", "sales_volume", *LINE_KEY))
        .groupBy("dt", "product_id")
        .agg(
            round_half_even(_geometric_mean(), 4).alias("price"),
            F.coalesce(F.sum(_usable_volume()), F.lit(0)).cast("bigint").alias("q"),
        )
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """The fact's price and category with the day's sales ``amount``, 0 without a usable volume."""
    return (
        lines_by_day(lines.select("dt", "product_id", "category_id", "price", "sales_volume", *LINE_KEY))
        .groupBy("dt", "product_id")
        .agg(
            _first_non_null("category_id").alias("category_id"),
            round_half_even(_geometric_mean(), 4).alias("price"),
            F.coalesce(_stable_sum(F.col("price"), _usable_volume().cast("double")), F.lit(0.0)).alias("amount"),
        )
    )


def daily_arithmetic_price(lines: DataFrame) -> DataFrame:
    """Alternative merge: arithmetic mean of the day's distinct lines, with their count."""
    return (
        lines_by_day(lines.select("dt", "product_id", "price", *LINE_KEY))
        .groupBy("dt", "product_id")
        .agg(
            round_half_even(_stable_sum(F.col("price")) / F.count(F.lit(1)), 4).alias("price"),
            F.count(F.lit(1)).alias("n_quotes"),
        )
    )


def daily_volume_weighted_price(lines: DataFrame) -> DataFrame:
    """Alternative merge: volume-weighted mean price and total volume.

    Only lines with a non-null, non-negative volume weigh in. ``price`` is NULL
    when the volume sums to 0 or no such line exists (then ``volume`` is 0).
    The amount does not depend on the order in which partial sums arrive, which
    could move quotients that end in 5 at the fifth decimal to either side.
    """
    v = _usable_volume()
    volume = F.coalesce(F.sum(v), F.lit(0)).cast("bigint")
    amount = _stable_sum(F.col("price"), v.cast("double"))
    return (
        lines_by_day(lines.select("dt", "product_id", "price", "sales_volume", *LINE_KEY))
        .groupBy("dt", "product_id")
        .agg(
            round_half_even(F.try_divide(amount, F.nullif(volume, F.lit(0)).cast("double")), 4).alias("price"),
            volume.alias("volume"),
        )
    )


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Give every distinct raw line its first rejection reason, or NULL if valid.

    Reasons: ``bad_file`` (irregular file name or impossible ``dt=`` date),
    ``null_product_id``, ``bad_price`` (NULL, NaN, infinite or not above 0) and
    ``negative_volume``. A NULL category or volume is not a rejection.
    """
    return unique_lines(with_reject_reason(quotes))


def with_reject_reason(quotes: DataFrame) -> DataFrame:
    """Like :func:`validate_quotes`, but still with the copies of lines, so no line is moved."""
    lines = dated_lines(quotes)
    reason = (
        F.when(~F.col("file_ok"), F.lit("bad_file"))
        .when(F.col("product_id").isNull(), F.lit("null_product_id"))
        .when(~F.coalesce(finite_positive("price"), F.lit(False)), F.lit("bad_price"))
        .when(F.col("sales_volume") < 0, F.lit("negative_volume"))
    )
    return lines.withColumn("reject_reason", reason)


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Distinct lines usable for pricing; file names are not checked here."""
    return (
        quotes.where(usable_line())
        .select(*LINE_KEY, "product_id", "category_id", "name", "price", "sales_volume")
        .dropDuplicates(LINE_KEY)
    )


def quote_sales_amount(quotes: DataFrame) -> DataFrame:
    """Valid distinct lines with ``sales_amount = price * sales_volume``."""
    return (
        validate_quotes(quotes)
        .where(F.col("reject_reason").isNull())
        .select(
            *LINE_KEY,
            "dt",
            "product_id",
            "price",
            "sales_volume",
            (F.col("price") * F.col("sales_volume")).alias("sales_amount"),
        )
    )
