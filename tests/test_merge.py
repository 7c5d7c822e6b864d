"""Merges into a published warehouse equal a full load, leave other files alone and keep surrogate keys."""

import json

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from starweave.plans import merge
from starweave.plans.merge import bring_in, merge_rows
from starweave.plans.publish import Superseded, WarehouseStore, load_warehouse
from starweave.sources.tables import read_sources

KEYS = {"CustomerKey": ("dim_customers", "CustomerID"), "SupplierKey": ("dim_suppliers", "SupplierID"),
        "ProductKey": ("dim_products", "ProductID")}


def rows(tables, table):
    """A table's rows as text, with natural keys in place of surrogate keys."""
    df = tables[table]
    for surrogate, (dimension, natural) in KEYS.items():
        if surrogate in df.columns:
            names = tables[dimension].select(surrogate, F.col(natural).alias(f"_{natural}"))
            df = df.join(names, surrogate, "left").drop(surrogate)
    return sorted(repr(tuple(r[c] for c in sorted(df.columns))) for r in df.collect())


def assert_same(found, expected):
    for table in expected:
        assert rows(found, table) == rows(expected, table), table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_a_database_equals_a_full_load(spark, tmp_path, folder):
    sources = read_sources(spark, data_dir(folder))
    root = str(tmp_path / "merged")
    before = bring_in(spark, sources, "oe_west", root)
    keys = {r.CustomerID: r.CustomerKey for r in before["dim_customers"].collect()}
    after = bring_in(spark, sources, "oe_east", root)
    assert_same(after, load_warehouse(spark, sources, str(tmp_path / "full")))
    assert keys.items() <= {r.CustomerID: r.CustomerKey for r in after["dim_customers"].collect()}.items()
    store = WarehouseStore(spark, root)
    first, last = (store.written_tables(v)["fact_orders"] for v in (store.first_version(), store.published_version()))
    assert last["path"] == first["path"] and len(json.loads(last["changes"])) == 1
    assert store.read_version(store.published_version())["fact_orders"].count() > spark.read.parquet(
        json.loads(last["changes"])[0][1]).count()
    version = store.published_version()
    bring_in(spark, sources, "oe_east", root)
    assert store.published_version() == version


def test_rows_of_a_new_database_are_not_looked_up_as_replaced(spark, tiny_dir, tmp_path):
    sources = read_sources(spark, tiny_dir)
    for source_db in ("oe_west", "oe_east"):
        bring_in(spark, sources, source_db, str(tmp_path))
    store = WarehouseStore(spark, str(tmp_path))
    (replaced, _), = json.loads(store.written_tables(store.published_version())["findings"]["changes"])
    assert [r[0] for r in spark.read.parquet(replaced).select("source_db").distinct().collect()] == ["oe_west"]


def test_changed_rows_are_merged(spark, tiny_dir, tmp_path):
    """Values of a few rows are changed for the test: prices, quantities, a supplier and a customer that go."""
    sources = read_sources(spark, tiny_dir)
    root = str(tmp_path / "changed")
    load_warehouse(spark, sources, root)
    price, quantity = F.abs("UnitPrice").cast("decimal(19,4)"), F.abs("Quantity").cast("short")
    supplier, customer = (df.where("source_db = 'oe_west'").agg(F.min(c)).head()[0]
                          for df, c in ((sources.suppliers, "SupplierID"), (sources.customers, "CustomerID")))
    now = sources.replace(
        products=sources.products.withColumn("UnitPrice", price), lines=sources.lines.withColumn("Quantity", quantity),
        suppliers=sources.suppliers.where((F.col("SupplierID") != supplier) | (F.col("source_db") != "oe_west")),
        customers=sources.customers.where((F.col("CustomerID") != customer) | (F.col("source_db") != "oe_west")))
    changed = sources.replace(**{t: getattr(sources, t).exceptAll(getattr(now, t)).unionByName(
        getattr(now, t).exceptAll(getattr(sources, t))) for t in ("customers", "suppliers", "products", "orders", "lines")},
        categories=sources.categories.limit(0), shippers=sources.shippers.limit(0))
    base = WarehouseStore(spark, root).published_version()
    assert_same(merge_rows(spark, now, changed, root, base), load_warehouse(spark, now, str(tmp_path / "whole")))


def test_interleaved_loads_keep_every_key(spark, tiny_dir, tmp_path, monkeypatch):
    """The first-ranked source is published while the other one is about to publish."""
    sources = read_sources(spark, tiny_dir)
    root, real, attempts = str(tmp_path), merge.load_once, []

    def overtaken(spark, own, root):
        monkeypatch.setattr(merge, "load_once", real)
        commit = WarehouseStore.commit

        def late(self, *args, **options):
            monkeypatch.setattr(WarehouseStore, "commit", commit)
            bring_in(spark, sources, "oe_east", root)
            attempts.append(own.scope)
            with pytest.raises(Superseded):
                commit(self, *args, **options)
            raise Superseded

        monkeypatch.setattr(WarehouseStore, "commit", late)
        return real(spark, own, root)

    monkeypatch.setattr(merge, "load_once", overtaken)
    after = bring_in(spark, sources, "oe_west", root)
    store = WarehouseStore(spark, root)
    first = store.read_version(store.first_version())
    assert attempts == ["oe_west"] and store.scope_of(store.published_version()) == "oe_east oe_west"
    for surrogate, (dimension, natural) in KEYS.items():
        then, now = ({r[natural]: r[surrogate] for r in t[dimension].collect()} for t in (first, after))
        assert then.items() <= now.items() and len(set(now.values())) == len(now) > len(then)
