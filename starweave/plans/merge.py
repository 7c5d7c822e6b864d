"""Merging rows into a published warehouse instead of loading it again.

``merge_rows`` finds what the new or changed source rows can touch: the dimension rows with
their natural keys, the orders with their ids, and orders whose customer or products they
change.  Only these are computed, by the same plans as a full load, and written as a change
to the published tables.  All other rows stay in the files they are in.  Natural keys keep
their surrogate keys.

A merge publishes only on top of the version it read.  If another load was faster, it starts again
from what that one published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.text import code_key
from starweave.operators.rules import (
    FlaggedSources, evaluate_rules, party_flags, product_flags, unknown_customers, unknown_products)
from starweave.plans.audits import changed_constraint_check, source_schema_validation
from starweave.plans.dimensions import build_dim_customers, build_dim_products, build_dim_suppliers, stage_orders_table
from starweave.plans.facts import LINE_COLUMNS, fact_rows
from starweave.plans.publish import Superseded, WarehouseStore, check, load_once, new_version, source_fingerprint
from starweave.plans.warehouse import accepted_stage_rows, build_warehouse
from starweave.sources.scratch import removed_afterwards, save_and_reload
from starweave.sources.tables import Sources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames).distinct()


def _having(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose values are among ``keys``, which has columns of the same names."""
    return df.join(keys, keys.columns, "left_semi").select(df.columns)


def touched_products(sources: Sources, changed: Sources, new_products: DataFrame, new_suppliers: DataFrame) -> DataFrame:
    """(source_db, ProductID) of products that changed, that gained or lost their dimension row, or
    whose supplier changed in their own source or has a new dimension row."""
    pair = ["source_db", "ProductID"]
    products = sources.products
    return _union([changed.products.select(pair), _having(products, new_products).select(pair),
                   _having(products, new_suppliers).select(pair),
                   _having(products, changed.suppliers.select("source_db", "SupplierID")).select(pair)])


def touched_orders(sources: Sources, changed: Sources, products: DataFrame, new_customers: DataFrame) -> DataFrame:
    """OrderIDs whose staged row or lines may come out differently."""
    coded = lambda df: df.withColumn("_code", code_key("CustomerID"))
    customers = _union([coded(changed.customers).select("source_db", "_code"),
                        _having(coded(sources.customers), coded(new_customers).select("_code")).select("source_db", "_code")])
    carriers = changed.shippers.select("source_db", F.col("ShipperID").alias("ShipVia"))
    return _union([df.select("OrderID") for df in (
        changed.orders, changed.lines, _having(sources.lines, products), _having(coded(sources.orders), customers),
        _having(sources.orders, carriers))])


def merge_rows(spark: SparkSession, sources: Sources, changed: Sources, root: str, base: str,
               new_database: str | None = None) -> dict[str, DataFrame]:
    """Merge ``changed`` rows into version ``base``; returns the published tables.

    ``sources`` are all rows as they are now.  ``changed`` are the rows that ``base`` was not loaded from
    and, where a row's values changed, also the row as it was.  The result equals a full load of ``sources``.
    Categories and carriers may come with a new database; those of databases already loaded must not change.
    ``new_database`` names the source database of all changed rows if ``base`` has no row of it; then its rows
    need no lookup.  Fails with ``Superseded`` if ``base`` is not the latest version when the merge is ready.
    """
    store = WarehouseStore(spark, root)
    fingerprint, version = source_fingerprint(sources), new_version()
    entries, old = store.written_tables(base), store.read_version(base)
    written: dict[str, DataFrame] = {}
    added: dict[str, DataFrame] = {}

    def change(table: str, replaced: DataFrame, rows: DataFrame) -> None:
        written[table], added[table] = store.write_change(version, fingerprint, entries[table], replaced, rows)

    written["dim_time"] = store.take_over(version, fingerprint, entries["dim_time"])
    customers = changed.customers.select("CustomerID").distinct()
    change("dim_customers", customers, build_dim_customers(
        spark, party_flags(_having(sources.customers, customers)), old["dim_customers"]))
    suppliers = changed.suppliers.select("SupplierID").distinct()
    change("dim_suppliers", suppliers, build_dim_suppliers(
        spark, party_flags(_having(sources.suppliers, suppliers)), old["dim_suppliers"]))
    # A supplier that comes or goes decides about the products of its own source.
    products = _union([changed.products.select("ProductID"), _having(
        sources.products, changed.suppliers.select("source_db", "SupplierID")).select("ProductID")])
    change("dim_products", products, build_dim_products(
        spark, product_flags(_having(sources.products, products), sources.categories, sources.suppliers), sources.categories,
        old["dim_products"]))

    def come_or_gone(table: str, key: str) -> DataFrame:
        before, after = old[table].select(key), written[table].select(key)
        return after.join(before, key, "left_anti").unionByName(before.join(after, key, "left_anti"))

    products = save_and_reload(touched_products(sources, changed, come_or_gone("dim_products", "ProductID"),
                                                come_or_gone("dim_suppliers", "SupplierID")))
    orders = save_and_reload(touched_orders(sources, changed, products, come_or_gone("dim_customers", "CustomerID")))
    # Saved, because the steps below read them several times.
    def held(df: DataFrame) -> DataFrame:
        """The rows of databases that ``base`` has."""
        return df if new_database is None else df.where(F.col("source_db") != new_database)

    def of_touched(df: DataFrame) -> DataFrame:
        rows = save_and_reload(_having(held(df), orders))
        if new_database is None:
            return rows
        return rows.unionByName(df.where((F.col("source_db") == new_database) & F.col("OrderID").isNotNull()))

    touched = sources.replace(orders=of_touched(sources.orders), lines=of_touched(sources.lines))
    strangers = unknown_customers(touched.orders, sources.customers)
    flagged = evaluate_rules(touched, unknown_products(touched.lines, sources.products), strangers)
    change("stage_orders", orders, stage_orders_table(accepted_stage_rows(touched, flagged, strangers=strangers)))
    built = written | {"stage_orders": added["stage_orders"]}
    change("line_dispositions", orders, build_warehouse(
        spark, touched, built=built, flagged=flagged).resolved_lines.select(*LINE_COLUMNS))
    change("fact_orders", orders, fact_rows(added["line_dispositions"]))

    # Findings and overlong values of the rows that were looked at again.
    rows = touched.replace(
        customers=_having(sources.customers, changed.customers.select("row_id", "source_db")),
        suppliers=_having(sources.suppliers, changed.suppliers.select("row_id", "source_db")),
        products=_having(sources.products, products))
    findings = FlaggedSources(
        customers=party_flags(rows.customers), suppliers=party_flags(rows.suppliers),
        products=product_flags(rows.products, sources.categories, sources.suppliers),
        orders=flagged.orders, lines=flagged.lines).findings()
    looked_at = {"customers": (rows.customers, changed.customers), "suppliers": (rows.suppliers, changed.suppliers),
                 "products": (rows.products, changed.products), "orders": (rows.orders, changed.orders),
                 "order_details": (rows.lines, changed.lines)}
    change("findings", _union([held(df).select("source_db", F.lit(t).alias("table_name"), "row_id")
                               for t, both in looked_at.items() for df in both]), findings)
    change("quarantine_overlength", _union([held(df).select(F.lit(f"src_{t}").alias("table_name"), "row_id")
                                            for t, both in looked_at.items() for df in both]),
           source_schema_validation(rows.replace(categories=changed.categories, shippers=changed.shippers)))

    check(store, version, fingerprint, written, found=changed_constraint_check(old, written, added))
    store.record_counts(version)
    store.commit(version, fingerprint, sources.scope, after=base)
    return written


def bring_in(spark: SparkSession, sources: Sources, source_db: str, root: str) -> dict[str, DataFrame]:
    """Load one source database into a warehouse that may hold others, or be empty.

    ``sources`` has the rows of all databases.  Several databases may be brought in at the same time: each
    load takes in what the others published before it.  A database that is there already changes nothing.
    """
    store = WarehouseStore(spark, root)
    while True:
        base = store.published_version()
        try:
            with removed_afterwards(spark):
                if base is None:
                    return load_once(spark, sources.only(source_db), root)
                held = store.scope_of(base).split()
                if source_db in held:
                    return store.read_version(base)
                return merge_rows(spark, sources.only(*held, source_db), sources.only(source_db), root, base, source_db)
        except Superseded:
            continue
