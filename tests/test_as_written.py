"""The as-written load keeps the original script's defects: repeated party rows, repaired
orders dropped by the raw shipper join, default ship dates outside the calendar, and fact
rows merged across sources unless one source offers several for a key."""

import pytest
from pyspark.sql import functions as F

from starweave.operators.rules import flag
from starweave.plans.as_written import (
    DEFAULT_SHIP_DATE, exact_date_key, load_as_written, merge_offers, party_forms)
from starweave.plans.warehouse import flag_sources_from_log
from starweave.sources.tables import read_findings_log, read_sources


@pytest.fixture(scope="module")
def as_written(spark, tiny_dir):
    src = read_sources(spark, tiny_dir)
    flagged = flag_sources_from_log(src, read_findings_log(spark, tiny_dir))
    return src, flagged, load_as_written(spark, src, flagged)


def test_an_alias_may_appear_twice_once_or_not_at_all(spark):
    """Made-up rows: (row, country, rule 4 finding, rule 5 finding)."""
    rows = [("alias r5", "US", False, True), ("alias r4", "britain ", True, False), ("alias", "US", False, False),
            ("other r4", "Peru", True, True), ("null", None, False, True)]
    df = spark.createDataFrame(rows, f"row_id string, Country string, {flag(4)} boolean, {flag(5)} boolean")
    got = sorted((r.row_id, r.Country or "") for r in party_forms(df).collect())
    assert got == [("alias", "US"), ("alias r4", "UK"), ("alias r5", "US"), ("alias r5", "USA"), ("null", "")]


def test_party_rows_have_keys_of_their_own(as_written):
    _, _, tables = as_written
    keys = tables["dim_suppliers"].select("SupplierKey")
    assert keys.distinct().count() == keys.count()


def test_fact_never_holds_orders_with_unknown_raw_shipper_or_missing_ship_date(as_written):
    src, _, tables = as_written
    fact = tables["fact_orders"]
    raw = src.orders.select("source_db", "OrderID", "ShipVia", "ShippedDate")
    shippers = src.shippers.select("source_db", F.col("ShipperID").alias("ShipVia"))
    known = raw.join(shippers, ["source_db", "ShipVia"], "left_semi")
    joined = fact.join(raw, ["source_db", "OrderID"])
    assert joined.join(known, ["source_db", "OrderID"], "left_anti").count() == 0
    first = src.orders.where((F.col("source_db") == "oe_east") & F.col("ShippedDate").isNull())
    lost = fact.where(F.col("source_db") == "oe_east").join(first.select("OrderID"), "OrderID", "left_semi")
    assert lost.count() == 0


def test_merge_keeps_the_first_source_and_the_later_order(spark, as_written):
    """Made-up offers: key 1 from both sources, key 2 from one, key 3 twice from one source."""
    fact = as_written[2]["fact_orders"]
    offers = [(1, "oe_east", "a", 10), (1, "oe_west", "b", 11), (2, "oe_west", "c", 12), (3, "oe_east", "d", 13),
              (3, "oe_east", "e", 14), (3, "oe_west", "f", 15)]
    rows = spark.createDataFrame(
        [{"ProductKey": k, "CustomerKey": 1, "SupplierKey": 1, "OrderDateKey": 1, "source_db": s, "line_row_id": r,
          "OrderID": o} for k, s, r, o in offers], fact.schema)
    merged, conflicts = merge_offers(rows)
    assert sorted((r.line_row_id, r.OrderID) for r in merged.collect()) == [
        ("a", 11), ("c", 12), ("d", 13), ("e", 14), ("f", 15)]
    assert [(r.ProductKey, r.rows_oe_east, r.rows_oe_west) for r in conflicts.collect()] == [(3, 2, 1)]


def test_exact_date_key_needs_midnight_inside_the_calendar(spark):
    rows = spark.createDataFrame(
        [("1996-01-01 00:00:00",), ("1996-01-01 09:30:00",), (str(DEFAULT_SHIP_DATE),), ("1998-12-31 00:00:00",)],
        "t string",
    ).select(exact_date_key(F.col("t").cast("timestamp_ntz")).alias("k"))
    assert [r["k"] for r in rows.collect()] == [0, None, None, 1095]
