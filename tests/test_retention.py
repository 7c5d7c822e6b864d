"""Clearing a warehouse removes what no kept version needs, and nothing else."""

import datetime as dt
import os

from starweave import jobs
from starweave.plans.publish import WarehouseStore
from starweave.sources.scratch import removed_afterwards, save_and_reload


def test_old_versions_and_leftovers_go(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    folders = lambda: {f"{tmp_path}/versions/{v}/{t}" for v in os.listdir(tmp_path / "versions") for t in os.listdir(tmp_path / "versions" / v)}
    tables = [store.publish({"t": spark.range(n)}, f"input {n}")["t"] for n in (1, 2)]
    old = store.written_tables(store.published_version())["t"]
    store.write_change("v3", "f", old, spark.range(1), spark.range(5, 6))
    store.commit("v3", "f")
    store.write("20200101T000000-stopped", "stopped", "t", spark.range(9))
    every = folders()
    store.clear(keep=1)
    assert folders() == every - {p for p in every if "stopped" in p}  # replaced within the grace period
    assert store.unfinished("stopped") == (None, set()) and tables[0].count() == 1
    store.clear(keep=1, grace=dt.timedelta(0))
    assert len(folders()) == 3 and sorted(r.id for r in store.read_published()["t"].collect()) == [1, 5]
    left = folders()
    store.clear(keep=1, grace=dt.timedelta(0))
    assert folders() == left


def test_retention_job(spark, tiny_dir):
    rows = jobs.warehouse_retention(spark, tiny_dir).collect()
    assert {(r.version, r.readable) for r in rows} == {(1, False), (2, True), (3, True)} and len(rows) == 18
    assert all(r.row_count > 0 for r in rows)


def test_saved_tables_go_after_their_block(spark):
    kept = save_and_reload(spark.range(3))
    with removed_afterwards(spark):
        path = save_and_reload(spark.range(4)).inputFiles()[0].removeprefix("file:").removeprefix("//")
        assert os.path.exists(path)
    assert not os.path.exists(path) and kept.count() == 3
