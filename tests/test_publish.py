"""Publishing under parallel writers, changed inputs and failed checks, and clusters along long chains."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from starweave.plans import publish
from starweave.plans.profiles import customer_identity_clusters
from starweave.sources.tables import read_sources


def test_parallel_entries_are_all_kept(spark, tmp_path):
    store = publish.WarehouseStore(spark, str(tmp_path))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: store.commit(f"v{i}", "f"), range(12)))
    assert store._read_json("commits").select("version").distinct().count() == 12


def test_fingerprint_follows_the_files(spark, tmp_path):
    path = f"{tmp_path}/t"
    spark.range(5).coalesce(1).write.parquet(path)
    before = publish.input_fingerprint([spark.read.parquet(path)], "rules")
    assert before == publish.input_fingerprint([spark.read.parquet(path)], "rules")
    file = next(f for f in os.listdir(path) if f.startswith("part-"))
    os.utime(f"{path}/{file}", (1, 1))
    assert before != publish.input_fingerprint([spark.read.parquet(path)], "rules")


def test_load_succeeds_after_a_rejected_version(spark, tiny_dir, tmp_path, monkeypatch):
    sources = read_sources(spark, tiny_dir)
    real = publish.warehouse_constraint_check
    broken = "table_name string, column_name string, check_kind string, bad_rows long"
    monkeypatch.setattr(publish, "warehouse_constraint_check",
                        lambda tables: spark.createDataFrame([("fact_orders", "x", "not_null", 1)], broken))
    with pytest.raises(publish.ConstraintViolation):
        publish.load_warehouse(spark, sources, str(tmp_path))
    store = publish.WarehouseStore(spark, str(tmp_path))
    fingerprint = publish.source_fingerprint(sources)
    assert store.published_version() is None and store.unfinished(fingerprint) == (None, set())
    monkeypatch.setattr(publish, "warehouse_constraint_check", real)
    publish.load_warehouse(spark, sources, str(tmp_path))
    assert store.published_for(fingerprint)["fact_orders"].count() > 0 and store.published_for("other") is None


def test_customers_linked_in_a_long_chain_are_one_cluster(spark):
    """Made-up rows: each shares its phone with the one before and its name and city with the one after."""
    rows = [(f"r{i:04}", None, f"555000{(i + 1) // 2:05}", f"name {i // 2}", "city") for i in range(300)]
    df = spark.createDataFrame(rows, "row_id string, CustomerID string, Phone string, CompanyName string, City string")
    out = customer_identity_clusters(spark, df).collect()
    assert {(r.cluster_id, r.cluster_size) for r in out} == {("r0000", 300)} and len(out) == 300
