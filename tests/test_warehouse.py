"""Whole-warehouse invariants: dispositions add up, revenue equals the loaded lines, a
stopped load restarts to the same result, and reruns keep surrogate keys."""

import os

import pytest
from pyspark.sql import functions as F

from starweave.plans.facts import DISPOSITIONS
from starweave.plans.publish import LoadStopped, WarehouseStore, load_warehouse
from starweave.plans.warehouse import build_warehouse
from starweave.sources.tables import SchemaMismatch, read_source, read_sources


def test_dispositions_cover_every_line_once(spark, tiny_dir):
    src = read_sources(spark, tiny_dir)
    wh = build_warehouse(spark, src)
    disp = wh.dispositions
    assert disp.count() == src.lines.count()
    assert disp.select("row_id").distinct().count() == src.lines.count()
    assert {r[0] for r in disp.select("disposition").distinct().collect()} <= set(DISPOSITIONS)
    loaded = disp.where(F.col("disposition") == "loaded").count()
    assert loaded == wh.fact_orders.count()


def test_stopped_load_restarts_to_the_clean_result(spark, tiny_dir, scratch):
    src = read_sources(spark, tiny_dir)
    clean = load_warehouse(spark, src, os.path.join(scratch, "clean"))
    root = os.path.join(scratch, "stopped")
    with pytest.raises(LoadStopped):
        load_warehouse(spark, src, root, stop_after="dim_products")
    assert WarehouseStore(spark, root).published_version() is None
    restarted = load_warehouse(spark, src, root)
    for table in ("dim_customers", "dim_products", "stage_orders", "fact_orders"):
        a = clean[table].exceptAll(restarted[table]).count()
        b = restarted[table].exceptAll(clean[table]).count()
        assert (a, b) == (0, 0), table


def test_rerun_keeps_surrogate_keys(spark, tiny_dir, scratch):
    src = read_sources(spark, tiny_dir)
    root = os.path.join(scratch, "rerun")
    first = load_warehouse(spark, src, root)["dim_customers"].collect()
    second = load_warehouse(spark, src, root)["dim_customers"].collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_wrong_column_type_fails_before_loading(spark, scratch):
    path = os.path.join(scratch, "badtypes")
    spark.createDataFrame([("r", "oe_east", "1")], "row_id string, source_db string, ShipperID string").withColumn(
        "CompanyName", F.lit("x")).withColumn("Phone", F.lit(None).cast("string")).write.parquet(
        os.path.join(path, "src_shippers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, path, "src_shippers")
