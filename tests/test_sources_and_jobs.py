"""File handling, landing, incremental jobs and streaming on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricelens.operators import index as ix
from pricelens.operators import lines as ln
from pricelens.operators.dimensions import load_category_dimension, load_product_dimension
from pricelens.plans import indices, reports
from pricelens.plans.jobs import increment_day, restate_after_late_lines
from pricelens.plans.lake import FACT_SCHEMA, INDEX_SCHEMA, Lake, job_lake
from pricelens.plans.quality import publish
from pricelens.sources.sinks import export_index_csv, read_partitioned, register_table
from pricelens.streaming import run_quote_stream
from pricelens.streaming.quote_stream import stored_fact, stored_index
from tests import builders as b

UTC = dt.timezone.utc


def _write_gbk(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode("gbk"))


def test_validation_reasons_and_file_checks(spark):
    quotes = b.quotes(spark, {"20250517": [(1, 10.0, 1), (None, 5.0), (2, float("nan")), (3, 4.0, -1)]})
    bad = b.quotes(spark, {"20250231": [(1, 10.0)]}).unionByName(
        b.quotes(spark, {"20250518": [(1, 10.0)]}).withColumn(
            "source_file", F.lit("feed000/raw/daily_price/dt=20250518/daily_prices_backup.csv")
        )
    )
    got = {(r["source_file"][-12:], r["line_no"]): r["reject_reason"] for r in ln.validate_quotes(quotes.unionByName(bad)).collect()}
    assert got[("20250517.csv", 1)] is None
    assert got[("20250517.csv", 2)] == "null_product_id"
    assert got[("20250517.csv", 3)] == "bad_price"
    assert got[("20250517.csv", 4)] == "negative_volume"
    assert got[("20250231.csv", 1)] == "bad_file"
    assert got[("s_backup.csv", 1)] == "bad_file"


def test_first_name_and_category_and_copies(spark):
    rows = [
        (1, None, None, 4.0, None, "x", "s", 1, "f/raw/daily_price/dt=20250101/daily_prices_20250101.csv", 1, dt.datetime(2025, 1, 2, tzinfo=UTC)),
        (1, 7, "second", 9.0, None, "x", "s", 1, "f/raw/daily_price/dt=20250101/daily_prices_20250101.csv", 2, dt.datetime(2025, 1, 2, tzinfo=UTC)),
        (1, 8, "third", 9.0, None, "x", "s", 1, "f/raw/daily_price/dt=20250101/daily_prices_20250101.csv", 3, dt.datetime(2025, 1, 2, tzinfo=UTC)),
    ]
    quotes = spark.createDataFrame(rows + rows[1:2] * 3, b._schema(b.QUOTE_COLUMNS))
    (r,) = ln.daily_price_fact(ln.kept_lines(quotes)).collect()
    assert r["category_id"] == 7 and r["name"] == "second"
    assert r["price"] == pytest.approx(round((4.0 * 9.0 * 9.0) ** (1 / 3), 4))


@pytest.fixture(scope="module")
def market(spark):
    cats = load_category_dimension(b.categories(spark, [
        (1000000, "a", 1, 0.5, None, None), (1010000, "a1", 2, 1.0, None, 1000000),
        (2000000, "b", 1, 0.5, None, None), (2010000, "b1", 2, 1.0, None, 2000000),
    ]))
    prods = load_product_dimension(b.products(spark, [
        (1, 1010000, "x", 1.0, 1.0, 0), (2, 1010000, "y", 2.0, 1.0, 0), (3, 2010000, "z", 1.0, 1.0, 0),
    ]))
    return prods, cats


def _quotes_with_arrivals(spark, lines):
    """Rows of (day, product_id, price, arrival) as quote lines, one file per day and arrival."""
    rows = []
    for i, (day, pid, price, arrival) in enumerate(lines, start=1):
        key = f"feed{arrival.day:03d}/raw/daily_price/dt={day}/daily_prices_{day}.csv"
        rows.append((pid, None, None, price, None, "x", "s", 1, key, i, arrival))
    return spark.createDataFrame(rows, b._schema(b.QUOTE_COLUMNS))


def _index_rows(df):
    return sorted((r["dt"], r["category_name"], round(r["index_value"], 9)) for r in df.collect())


@pytest.mark.parametrize("late_day", ["20250103", "20250101"])
def test_restatement_equals_full_rebuild(spark, market, tmp_path, late_day):
    prods, cats = market
    def t(d, h=1):
        return dt.datetime(2025, 1, d, h, tzinfo=UTC)

    quotes = _quotes_with_arrivals(spark, [
        ("20250101", 1, 10.0, t(2)), ("20250101", 2, 20.0, t(2)), ("20250101", 3, 5.0, t(2)),
        ("20250102", 1, 11.0, t(3)), ("20250102", 3, 6.0, t(3)),
        ("20250103", 1, 12.0, t(4)), ("20250103", 2, 18.0, t(4)),
        ("20250104", 3, 7.0, t(5)),
        (late_day, 2, 30.0, t(20)),
    ])
    cutoff = t(10)
    got = restate_after_late_lines(spark, quotes, cutoff, prods, cats, Lake(str(tmp_path / "lake")))
    want = ix.compute_price_index(ln.daily_price_fact(ln.kept_lines(quotes)), prods, cats)
    assert _index_rows(got) == _index_rows(want)


def test_increment_equals_full_rebuild(spark, market, tmp_path):
    prods, cats = market
    quotes = b.quotes(spark, {
        "20250101": [(1, 10.0), (2, 20.0), (3, 5.0)],
        "20250102": [(1, 11.0), (3, 6.0)],
        "20250103": [(1, 12.0), (2, 18.0), (2, 22.0), (None, 1.0)],
    })
    raw = tmp_path / "raw"
    quotes.write.parquet(str(raw / "price_quotes.parquet"))
    prods.withColumnRenamed("base_price", "price").write.parquet(str(raw / "product_catalog.parquet"))
    cats.write.parquet(str(raw / "category_tree.parquet"))
    lake = Lake(str(tmp_path / "lake"))
    day = dt.date(2025, 1, 3)
    first = _index_rows(increment_day(spark, str(raw), day, lake))
    again = _index_rows(increment_day(spark, str(raw), day, lake))
    want = _index_rows(
        ix.compute_price_index(ln.daily_price_fact(ln.kept_lines(quotes)), prods, cats).where(F.col("dt") == F.lit(day))
    )
    assert first == want == again
    rejected = spark.read.parquet(lake.quarantine).where(F.col("dt") == F.lit(day)).count()
    assert rejected == 1


def test_increments_from_the_first_day_and_reruns(spark, market, tmp_path):
    prods, cats = market
    quotes = b.quotes(spark, {
        "20250101": [(1, 10.0), (2, 20.0), (3, 5.0)], "20250102": [(1, 11.0), (3, 6.0)], "20250103": [(1, 12.0), (2, 18.0)],
    })
    raw = tmp_path / "raw"
    quotes.write.parquet(str(raw / "price_quotes.parquet"))
    prods.withColumnRenamed("base_price", "price").write.parquet(str(raw / "product_catalog.parquet"))
    cats.write.parquet(str(raw / "category_tree.parquet"))
    lake = Lake(str(tmp_path / "lake"))
    want = _index_rows(ix.compute_price_index(ln.daily_price_fact(ln.kept_lines(quotes)), prods, cats))
    for day in (1, 2, 3, 1, 2):
        increment_day(spark, str(raw), dt.date(2025, 1, day), lake)
        stored = _index_rows(read_partitioned(spark, lake.index, INDEX_SCHEMA, grain="day"))
        assert stored == [r for r in want if r[0].day <= stored[-1][0].day] and stored[-1][0].day >= day
    assert stored == want


def test_a_corrected_day_keeps_nothing_stale(spark, market, tmp_path):
    """2 January first has a line without an id and a price for SKU 2; then neither; then no usable line at all."""
    prods, cats = market
    lake, day = Lake(str(tmp_path / "lake")), dt.date(2025, 1, 2)
    for k, lines in enumerate([[(1, 11.0), (2, 9.0), (None, 3.0)], [(1, 11.0)], [(None, 1.0)]]):
        raw = tmp_path / f"raw{k}"
        b.quotes(spark, {"20250101": [(1, 10.0), (2, 20.0)], "20250102": lines}).write.parquet(str(raw / "price_quotes.parquet"))
        prods.withColumnRenamed("base_price", "price").write.parquet(str(raw / "product_catalog.parquet"))
        cats.write.parquet(str(raw / "category_tree.parquet"))
        index = increment_day(spark, str(raw), day, lake)
        rejects = spark.read.parquet(lake.quarantine).where(F.col("dt") == F.lit(day)).count()
        priced = read_partitioned(spark, lake.fact, FACT_SCHEMA, grain="day").where(F.col("dt") == F.lit(day)).count()
        assert (rejects, priced, index.isEmpty()) == [(1, 2, False), (0, 1, False), (1, 0, True)][k]


def test_unreadable_state_stops_the_increment(spark, market, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    os.makedirs(lake.basket)
    with open(f"{lake.basket}/part-0.parquet", "w") as file:
        file.write("not a table")
    b.quotes(spark, {"20250101": [(1, 10.0)]}).write.parquet(str(tmp_path / "raw" / "price_quotes.parquet"))
    with pytest.raises(Exception, match="(?i)parquet|footer|schema"):
        increment_day(spark, str(tmp_path / "raw"), dt.date(2025, 1, 1), lake)
    assert not os.path.exists(lake.fact)


def test_export_keeps_names_as_they_are(spark, tmp_path):
    names = ["a", " a", "a ", 'the "b", c']
    rows = [(dt.date(2025, 1, 1), "category", n, "laspeyres", 100.0) for n in names]
    export_index_csv(spark.createDataFrame(rows, INDEX_SCHEMA), str(tmp_path / "csv"))
    back = spark.read.schema(INDEX_SCHEMA).option("header", True).option("escape", '"').csv(str(tmp_path / "csv"))
    assert sorted(r["category_name"] for r in back.collect()) == sorted(names)


def test_registered_table_follows_its_folder(spark, tmp_path):
    for k in (1, 2):
        spark.range(k).write.parquet(str(tmp_path / str(k)))
        register_table(spark, "moved_tables", "numbers", str(tmp_path / str(k)))
        assert spark.table("moved_tables.numbers").count() == k


def test_stream_restart_matches_batch(spark, market, tmp_path):
    prods, cats = market
    def t(d):
        return dt.datetime(2025, 1, d, 1, tzinfo=UTC)

    batches = [
        [("20250102", 1, 11.0, t(3)), ("20250102", 3, 6.0, t(3))],
        [("20250101", 1, 10.0, t(4)), ("20250101", 2, 20.0, t(4)), ("20250101", 3, 5.0, t(4))],
        [("20250103", 1, 12.0, t(5)), ("20250103", 2, 18.0, t(5))],
    ]
    source = tmp_path / "arrivals"
    lake = Lake(str(tmp_path / "lake"))
    checkpoint = str(tmp_path / "checkpoint")
    everything = None
    for i, lines in enumerate(batches):
        df = _quotes_with_arrivals(spark, lines).withColumn("line_no", F.col("line_no") + 100 * i)
        df.coalesce(1).write.mode("append").parquet(str(source))
        everything = df if everything is None else everything.unionByName(df)
        # A stop after every file: each run resumes from the checkpoint.
        run_quote_stream(spark, str(source), lake, checkpoint, prods, cats, max_files_per_trigger=1)
    want_fact = ln.daily_price_fact(ln.kept_lines(everything))
    assert sorted(tuple(r) for r in stored_fact(spark, lake).collect()) == sorted(tuple(r) for r in want_fact.collect())
    assert _index_rows(stored_index(spark, lake)) == _index_rows(ix.compute_price_index(want_fact, prods, cats))


DAY_FILE = "feed000/raw/daily_price/dt={0}/daily_prices_{0}.csv"


def _lines(spark, rows):
    """Rows of (day, line, product_id, price, volume) as quote lines of one file a day."""
    arrival = dt.datetime(2025, 2, 1, tzinfo=UTC)
    full = [(pid, None, None, price, None, "x", "s", volume, DAY_FILE.format(day), line, arrival) for day, line, pid, price, volume in rows]
    return spark.createDataFrame(full, b._schema(b.QUOTE_COLUMNS))


def test_blocked_days_are_never_stored(spark, tmp_path):
    values = {1: 100.0, 2: 150.0, 3: 226.0, 4: 100.0, 5: 101.0}
    index = spark.createDataFrame([(dt.date(2025, 1, d), "总指数", "__ALL__", "laspeyres", v) for d, v in values.items()], INDEX_SCHEMA)
    gate = publish(index, Lake(str(tmp_path)))
    assert {r["dt"].day for r in gate.where("blocked").collect()} == {3, 4}
    assert {r["dt"].day for r in spark.read.parquet(Lake(str(tmp_path)).index).collect()} == {1, 2, 5}


def test_states_are_stored(spark, small_root):
    for job, query, table in [("compute_price_index", indices.compute_price_index, "index"), ("base_basket", indices.base_basket, "basket"), ("sku_last_prices", reports.sku_last_prices, "last_prices")]:
        returned = query(spark, small_root)
        stored = spark.read.parquet(getattr(job_lake(spark, job, small_root), table)).select(returned.columns)
        assert returned.count() > 0 and returned.exceptAll(stored).isEmpty() and stored.exceptAll(returned).isEmpty()
