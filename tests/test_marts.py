"""Reports made from published warehouses: column profiles, version histories, table changes
and restatements."""

import datetime as dt
import os

from compare import duckdb_rows
from pyspark.sql import functions as F

from starweave import jobs
from starweave import reference_sql as R
from starweave.plans.audits import changed_constraint_check, foreign_key_violations, key_blocks, warehouse_constraint_check
from starweave.plans.publish import WarehouseStore
from starweave.sources.tables import read_sources


def test_reports_reuse_the_published_warehouse(spark, tiny_dir, monkeypatch):
    jobs.revenue_by_category_year(spark, tiny_dir)

    def fail(*args, **kwargs):
        raise AssertionError("loaded again")

    monkeypatch.setattr(jobs, "load_warehouse", fail)
    monkeypatch.setattr(jobs.rules, "evaluate_rules", fail)
    assert jobs.revenue_by_category_year(spark, tiny_dir).count() > 0
    assert jobs.explain_fact_losses(spark, tiny_dir).count() > 0


def test_constraint_check_reports_broken_tables(spark, tiny_dir):
    sources = read_sources(spark, tiny_dir)
    tables = dict(jobs._published_tables(spark, tiny_dir, sources))
    gone = tables["dim_products"].orderBy("ProductKey").limit(1)
    lost = tables["fact_orders"].join(gone, "ProductKey", "left_semi").count()
    tables["dim_products"] = tables["dim_products"].join(gone, "ProductKey", "left_anti")
    tables["stage_orders"] = tables["stage_orders"].unionAll(tables["stage_orders"].orderBy("OrderID").limit(1))
    found = {(r.table_name, r.check_kind, r.column_name): r.bad_rows
             for r in jobs.audits.warehouse_constraint_check(tables).collect()}
    assert len(found) == 14 and lost > 0
    assert {k: n for k, n in found.items() if n} == {
        ("fact_orders", "fk", "ProductKey"): lost, ("stage_orders", "pk", "OrderID"): 2}


def test_foreign_keys_are_checked_in_blocks(spark):
    """Keys made up for the test: dense, negative, very large and missing ones."""
    keys = spark.range(1, 6401).select(F.lit("ProductKey").alias("column_name"), F.col("id").alias("_key"))
    assert key_blocks(keys.unionAll(keys)).count() == 101
    known = [-1, 0, 63, 64, 2**62]
    used = [*known, None, -2, -2, 1, 65, 2**62 + 1, -2**63]
    dates = "OrderDateKey int, RequiredDateKey int, ShippedDateKey int"
    tables = {t: spark.createDataFrame([(k,) for k in known], f"{c} long") for t, c in (
        ("dim_products", "ProductKey"), ("dim_customers", "CustomerKey"), ("dim_suppliers", "SupplierKey"))}
    tables["dim_time"] = spark.createDataFrame([(-1,), (5,)], "TimeKey int")
    tables["fact_orders"] = spark.createDataFrame(
        [(k, 0, None, 5, -1, 6) for k in used], f"ProductKey long, CustomerKey long, SupplierKey long, {dates}")
    assert {r.column_name: r.bad_rows for r in foreign_key_violations(tables).collect()} == {
        "ProductKey": 6, "CustomerKey": 0, "SupplierKey": 0, "OrderDateKey": 0, "RequiredDateKey": 0, "ShippedDateKey": len(used)}


def test_checks_of_a_change_find_what_full_checks_find(spark, tiny_dir):
    """Sound and broken changes, made up for the test, to tables that were sound before."""
    old = dict(jobs._published_tables(spark, tiny_dir, read_sources(spark, tiny_dir)))
    fact, products, stage = (old[t] for t in ("fact_orders", "dim_products", "stage_orders"))
    order = fact.agg(F.min("OrderID")).head()[0]
    product = fact.where(F.col("OrderID") == order).agg(F.min("ProductKey")).head()[0]
    own, rest = fact.where(F.col("OrderID") == order), fact.where(F.col("OrderID") != order)
    other = products.where(F.col("ProductKey") != product)
    key = lambda df, value: df.withColumn("ProductKey", F.lit(value).cast("long"))
    unknown, unshipped = key(own, -5), own.withColumn("ShipperCompany", F.lit(None).cast("string"))
    one = products.where(F.col("ProductKey") == product)
    changes = {
        "sound": {"fact_orders": (rest, own), "dim_products": (other, one)},
        "unknown key and no carrier": {"fact_orders": (rest, unknown.unionAll(unshipped))},
        "product gone": {"fact_orders": (rest, own), "dim_products": (other, one.limit(0))},
        "key taken twice": {"dim_products": (products, one.withColumn("ProductID", F.lit(-1).cast("long")))},
        "no key": {"dim_products": (other, key(one, None)), "stage_orders": (stage, stage.limit(1).withColumn(
            "OrderID", F.lit(None).cast("long")))},
    }
    bad = {}
    for name, change in changes.items():
        tables = old | {t: kept.unionByName(rows) for t, (kept, rows) in change.items()}
        found, full = ({(r.table_name, r.check_kind, r.column_name): r.bad_rows for r in check.collect()} for check in (
            changed_constraint_check(old, tables, {t: rows for t, (_, rows) in change.items()}), warehouse_constraint_check(tables)))
        assert found == full, name
        bad[name] = sum(full.values())
    assert bad.pop("sound") == 0 and all(bad.values())


def test_supplied_log_load_publishes_all_tables(spark, tiny_dir):
    fact = jobs.supplied_log_load(spark, tiny_dir)
    tables = WarehouseStore(spark, jobs.warehouse_root(spark, tiny_dir, "supplied_log")).read_published()
    assert {"findings", "dim_time", "dim_customers", "stage_orders", "fact_orders", "tolerated_violations"} <= set(tables)
    missing = fact.where("ShipperCompany is null").count()
    assert sum(r.bad_rows for r in tables["tolerated_violations"].collect()) == missing


def test_history_numbers_published_versions(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    for version, rows in (("v-b", 3), ("v-a", 5)):
        store.write(version, f"input {rows}", "t", spark.range(rows))
        store.record_counts(version)
        store.commit(version, f"input {rows}")
    store.write("v-c", "stopped", "t", spark.range(9))
    assert sorted(map(tuple, store.history().collect())) == [(1, "t", 3, False, "input 3"), (2, "t", 5, True, "input 5")]


def test_column_profile_counts_exactly(spark, odd_dir):
    got = {(r.table_name, r.source_db, r.column_name): r for r in jobs.source_column_profile(spark, odd_dir).collect()}
    for table, column in (("src_customers", "Country"), ("src_suppliers", "HomePage"), ("src_orders", "Freight"),
                          ("src_order_details", "Discount"), ("src_categories", "Picture")):
        text = column in ("Country", "HomePage")
        _, rows = duckdb_rows(odd_dir, f"""SELECT source_db, count(*), count(*) - count({column}), count(DISTINCT {column}),
            {f"count(*) FILTER (WHERE trim({column}) = ''), max(length({column}))" if text else "NULL, NULL"}
            FROM {table} GROUP BY 1""")
        for source_db, *want in rows:
            r = got[table, source_db, column]
            assert [r.row_count, r.null_count, r.distinct_count, r.blank_count, r.max_length] == want, (table, column)


def test_restatement_is_the_difference_of_two_loads(spark, tiny_dir, tmp_path):
    """The fact at the close comes from reference SQL over the rows entered before it."""
    import duckdb

    close = dt.datetime(1998, 1, 1)
    db = duckdb.connect()
    for t in ("src_customers", "src_suppliers", "src_categories", "src_shippers", "src_products", "src_line_entries"):
        db.execute(f"CREATE VIEW {t} AS FROM read_parquet('{os.path.join(tiny_dir, t)}.parquet')")
    db.execute(f"CREATE VIEW src_orders AS FROM read_parquet('{tiny_dir}/src_orders.parquet') WHERE EnteredAt < '{close}'")
    db.execute(f"""CREATE VIEW src_order_details AS FROM read_parquet('{tiny_dir}/src_order_details.parquet')
        WHERE row_id IN (SELECT row_id FROM src_line_entries WHERE EnteredAt < '{close}')""")
    loaded = " SELECT row_id FROM lines WHERE disposition = 'loaded'"
    then = {r[0] for r in db.execute("WITH " + R._LOADS + loaded).fetchall()}
    now = {r[0] for r in duckdb_rows(tiny_dir, "WITH " + R._LOADS + loaded)[1]}
    old = {r[0] for r in duckdb_rows(tiny_dir, f"""SELECT l.row_id FROM src_order_details l JOIN src_orders o
        ON o.source_db = l.source_db AND o.OrderID = l.OrderID WHERE o.OrderDate < '{close}'""")[1]}
    got = {(r.line_row_id, r.change) for r in jobs.closed_year_restatement(spark, tiny_dir).collect()}
    assert got == {(r, "added") for r in (now - then) & old} | {(r, "removed") for r in (then - now) & old}
    assert got
