"""Runnable jobs: each takes a Spark session and the folder holding the source
tables, and returns its result as a DataFrame.

Jobs that publish tables write them under the warehouse root of the source
folder (see ``warehouse_root``): ``spark.starweave.warehouse.root`` when the
session sets it, otherwise a folder per source under ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import date_key
from starweave.operators import actions, rules
from starweave.operators.declared import DeclaredRule
from starweave.operators.keys import assign_surrogate_keys
from starweave.plans import audits, marts, profiles, reports, trials
from starweave.plans.corrections import merge_corrections, regained_lines
from starweave.plans.dimensions import (
    build_dim_customers,
    build_dim_products,
    build_dim_suppliers,
    product_category_join,
    stage_orders_table,
)
from starweave.plans.merge import bring_in
from starweave.plans.incremental import BATCH_CUTOFF
from starweave.plans.publish import (
    DIMENSIONS, LoadStopped, WarehouseStore, ensure_checkpoint_dir, load_warehouse, publish_dimensions, source_fingerprint)
from starweave.plans import as_written
from starweave.plans.sales_updates import update_sales_mart
from starweave.plans.warehouse import Warehouse, flag_sources_from_log, published_warehouse
from starweave.sources.findings_log import normalize_log
from starweave.sources.scratch import removed_afterwards
from starweave.sources.tables import SOURCE_ORDER, Sources, read_findings_log, read_sources
from starweave.streaming.arrivals import late_line_report as read_late_line_report
from starweave.streaming.arrivals import order_entries, start_arrivals, start_order_entries
from starweave.streaming.facts import FactStream, start_fact_stream
from starweave.streaming.findings import (
    read_line_findings,
    read_order_findings,
    start_line_findings,
    start_order_findings,
)
from starweave.streaming.sources import progress_folder, read_source_stream, table_stream_path
from starweave.streaming.staging import read_staging, start_staging

ROOT_CONF = "spark.starweave.warehouse.root"


def warehouse_root(spark: SparkSession, source_dir: str, job: str = "warehouse") -> str:
    """Where a job publishes its tables for one source folder."""
    base = spark.conf.get(ROOT_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starweave"
    path = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    digest = hashlib.sha1(system.makeQualified(path).toString().encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{digest}/{job}"


def _prepare(spark: SparkSession, source_dir: str) -> Sources:
    ensure_checkpoint_dir(spark, warehouse_root(spark, source_dir, "_checkpoints"))
    return read_sources(spark, source_dir)


def _published_tables(spark: SparkSession, source_dir: str, sources: Sources) -> dict[str, DataFrame]:
    """The published tables of the sources, loaded first only if no published version matches them."""
    root = warehouse_root(spark, source_dir, "warehouse")
    return WarehouseStore(spark, root).published_for(source_fingerprint(sources)) or load_warehouse(spark, sources, root)


def _warehouse(spark: SparkSession, source_dir: str) -> tuple[Sources, Warehouse]:
    """The sources and their published warehouse, for reports and audits."""
    sources = _prepare(spark, source_dir)
    return sources, published_warehouse(sources, _published_tables(spark, source_dir, sources))


# --- rules ------------------------------------------------------------------

def rule_product_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 1: source products whose UnitPrice is missing or negative (rejected)."""
    return rules.rule_product_price(_prepare(spark, source_dir).products)


def rule_line_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 2: order lines whose Quantity is missing, zero or negative (rejected, cascading)."""
    return rules.rule_line_quantity(_prepare(spark, source_dir).lines)


def rule_high_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 3: lines discounted above half on a unit price above 300 (allowed, cascade-exempt)."""
    return rules.rule_high_discount(_prepare(spark, source_dir).lines)


def rule_country_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 4: customers and suppliers whose country is an alias of USA or UK (fixed)."""
    s = _prepare(spark, source_dir)
    return rules.rule_country_alias(s.customers, s.suppliers)


def rule_postal_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 5: customers and suppliers whose postal code is not 5 characters (allowed)."""
    s = _prepare(spark, source_dir)
    return rules.rule_postal_length(s.customers, s.suppliers)


def rule_product_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 6: products with a missing or unknown category or supplier (rejected)."""
    s = _prepare(spark, source_dir)
    return rules.rule_product_references(s.products, s.categories, s.suppliers)


def rule_line_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 7: lines whose product is missing or unknown in their source (rejected, cascading)."""
    s = _prepare(spark, source_dir)
    return rules.rule_line_product(s.lines, s.products)


def rule_order_customer_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 8: orders with a missing or unknown customer, or no ship address and city (rejected)."""
    s = _prepare(spark, source_dir)
    return rules.rule_order_customer_address(s.orders, s.customers)


def rule_order_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 9: orders whose shipper is missing or unknown (fixed with the fallback carrier)."""
    s = _prepare(spark, source_dir)
    return rules.rule_order_shipper(s.orders, s.shippers)


def rule_freight_over_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 10: orders whose freight exceeds the value of their own lines (allowed)."""
    s = _prepare(spark, source_dir)
    return rules.rule_freight_over_total(s.orders, s.lines)


def rule_missing_ship_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 11: orders without a ship date (fixed: loaded with the unknown-date key)."""
    return rules.rule_missing_ship_date(_prepare(spark, source_dir).orders)


def rule_product_name_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule 12: products whose name starts with A, F or M (upper-cased in the dimension)."""
    return rules.rule_product_name_prefix(_prepare(spark, source_dir).products)


def dq_findings_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate all twelve rules and publish the findings log; returns the log."""
    s = _prepare(spark, source_dir)
    store = WarehouseStore(spark, warehouse_root(spark, source_dir, "findings"))
    return store.publish({"findings": rules.build_findings(s)})["findings"]


# --- actions ----------------------------------------------------------------

def product_reject_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source product rows with no reject finding under rules 1 or 6."""
    s = _prepare(spark, source_dir)
    flagged = rules.product_flags(s.products, s.categories, s.suppliers)
    return actions.accepted_products(flagged).select("source_db", "row_id", "ProductID")


def order_reject_with_override(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders kept under the original override policy (rule 9, 10 or 11 readmits a rule 8 reject)."""
    s = _prepare(spark, source_dir)
    flagged = rules.order_flags(s.orders, s.customers, s.shippers, s.lines)
    return actions.orders_with_override(flagged).select("source_db", "row_id", "OrderID", "readmitted")


def line_cascade_reject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that survive line rejects and their order cascade."""
    s = _prepare(spark, source_dir)
    return actions.cascade_reject(rules.line_flags(s.lines, s.products)).select(
        "source_db", "row_id", "OrderID", "ProductID", "exempted")


def country_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and supplier countries before and after alias rewriting."""
    s = _prepare(spark, source_dir)
    return profiles.country_standardize(s.customers, s.suppliers)


def flagged_value_fix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The values repaired by rules 9 and 12."""
    s = _prepare(spark, source_dir)
    orders = rules.order_flags(s.orders, s.customers, s.shippers, s.lines)
    products = rules.product_flags(s.products, s.categories, s.suppliers)
    return actions.flagged_value_fixes(orders, products)


def product_category_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source products with their own source's category name and description."""
    s = _prepare(spark, source_dir)
    return product_category_join(s.products, s.categories).select(
        "source_db", "row_id", "ProductID", "CategoryID", "CategoryName", "Description")


def order_date_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source order's order, required and shipped date keys (-1 when unknown)."""
    o = _prepare(spark, source_dir).orders
    return o.select("source_db", "row_id", "OrderID", date_key("OrderDate").alias("OrderDateKey"),
                    date_key("RequiredDate").alias("RequiredDateKey"), date_key("ShippedDate").alias("ShippedDateKey"))


def order_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count and exact line value total per (source_db, OrderID)."""
    return rules.order_line_totals(_prepare(spark, source_dir).lines)


# --- keys and loads ---------------------------------------------------------

def surrogate_key_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys assigned source by source: the first source's codes, then the codes only
    the second source adds, numbered after the maximum."""
    c = _prepare(spark, source_dir).customers
    east = c.where(F.col("source_db") == "oe_east").select("CustomerID").distinct()
    west = c.where(F.col("source_db") == "oe_west").select("CustomerID").distinct()
    first = assign_surrogate_keys(spark, east, "CustomerID", "CustomerKey").withColumn("source_db", F.lit("oe_east"))
    second = assign_surrogate_keys(spark, west, "CustomerID", "CustomerKey", existing=first).withColumn(
        "source_db", F.lit("oe_west"))
    return first.unionByName(second)


def _publish_dimension(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    s = _prepare(spark, source_dir)
    store = WarehouseStore(spark, warehouse_root(spark, source_dir, name))
    previous = store.read_published_table(name)
    return store.publish({name: build(s, previous)})[name]


def customer_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish dim_customers; a rerun keeps every existing CustomerKey."""
    return _publish_dimension(spark, source_dir, "dim_customers", lambda s, prev: build_dim_customers(
        spark, rules.party_flags(s.customers), prev))


def supplier_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish dim_suppliers; a rerun keeps every existing SupplierKey."""
    return _publish_dimension(spark, source_dir, "dim_suppliers", lambda s, prev: build_dim_suppliers(
        spark, rules.party_flags(s.suppliers), prev))


def product_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish dim_products from accepted product rows."""
    return _publish_dimension(spark, source_dir, "dim_products", lambda s, prev: build_dim_products(
        spark, rules.product_flags(s.products, s.categories, s.suppliers), s.categories, prev))


def order_staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish stage_orders: accepted order headers, first source winning, shippers repaired."""
    s = _prepare(spark, source_dir)
    from starweave.plans.dimensions import stage_order_rows
    rows = stage_order_rows(rules.order_flags(s.orders, s.customers, s.shippers, s.lines))
    store = WarehouseStore(spark, warehouse_root(spark, source_dir, "stage_orders"))
    return store.publish({"stage_orders": stage_orders_table(rows)})["stage_orders"]


def fact_orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and publish the whole warehouse; returns the fact rows."""
    return warehouse_full_load(spark, source_dir)


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read, check, load and publish every warehouse table; returns the fact rows."""
    s = _prepare(spark, source_dir)
    return load_warehouse(spark, s, warehouse_root(spark, source_dir, "warehouse"))["fact_orders"]


def warehouse_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """A load stopped after writing the staging table, then started again on the same input.
    The restarted load reuses what the stopped one wrote and publishes the same warehouse."""
    s = _prepare(spark, source_dir)
    root = warehouse_root(spark, source_dir, "restart")
    try:
        load_warehouse(spark, s, root, stop_after="stage_orders")
    except LoadStopped:
        pass
    return load_warehouse(spark, s, root)["fact_orders"]


def supplied_log_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and publish the warehouse acting on the supplied findings log instead of the rules; returns the fact.

    The log may miss an unknown shipper, whose orders then load without a carrier.  Such rows
    are reported in the table ``tolerated_violations`` and do not stop the load.
    """
    s = _prepare(spark, source_dir)
    return load_warehouse(spark, s, warehouse_root(spark, source_dir, "supplied_log"),
                          log=read_findings_log(spark, source_dir), tolerated=("ShipperCompany",))["fact_orders"]


def declared_rules_load(spark: SparkSession, source_dir: str, rules: tuple[DeclaredRule, ...]) -> DataFrame:
    """Load and publish a warehouse of its own under the built-in rules and the caller's.

    Returns what becomes of every source line and, where it is loaded, the country of its customer.
    """
    s = _prepare(spark, source_dir)
    tables = load_warehouse(spark, s, warehouse_root(spark, source_dir, "declared_rules"), rules=rules)
    countries = tables["dim_customers"].select("CustomerKey", F.col("Country").alias("CustomerCountry"))
    loaded = F.when(F.col("disposition") == "loaded", F.col("CustomerKey")).alias("CustomerKey")
    return tables["line_dispositions"].select("source_db", "row_id", "OrderID", "ProductID", "disposition", loaded).join(
        countries, "CustomerKey", "left").drop("CustomerKey")


def warehouse_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published versions of a new warehouse that is loaded from the first source alone, then from all."""
    s = _prepare(spark, source_dir)
    root = warehouse_root(spark, source_dir, f"history-{uuid.uuid4().hex[:12]}")
    load_warehouse(spark, s.only(SOURCE_ORDER[0]), root)
    load_warehouse(spark, s, root)
    loaded = ["dim_time", "dim_customers", "dim_suppliers", "dim_products", "stage_orders", "fact_orders"]
    return WarehouseStore(spark, root).history().where(F.col("table_name").isin(loaded))


def warehouse_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions of a new warehouse after three loads, a stopped load and a clearing that keeps two versions."""
    s = _prepare(spark, source_dir)
    root = warehouse_root(spark, source_dir, f"retention-{uuid.uuid4().hex[:12]}")
    load_warehouse(spark, s.only(SOURCE_ORDER[0]), root)
    early = s.orders.where(F.col("EnteredAt") < F.lit(BATCH_CUTOFF))
    load_warehouse(spark, s.replace(orders=early, scope=f"orders before {BATCH_CUTOFF}"), root)
    load_warehouse(spark, s, root)
    try:
        load_warehouse(spark, s.only(SOURCE_ORDER[-1]), root, stop_after="fact_orders")
    except LoadStopped:
        pass
    store = WarehouseStore(spark, root)
    store.clear(keep=2, grace=dt.timedelta(0))  # nobody else reads this warehouse
    return store.versions().where(F.col("table_name").isin(*DIMENSIONS, "dim_time", "stage_orders", "fact_orders")).select(
        "version", "table_name", "row_count", "readable")


def warehouse_merge_new_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changes in each table when the first-ranked source is merged into a warehouse published from the other one."""
    s = _prepare(spark, source_dir)
    root = warehouse_root(spark, source_dir, f"merge-{uuid.uuid4().hex[:12]}")
    before = bring_in(spark, s, SOURCE_ORDER[-1], root)
    return marts.table_changes(before, bring_in(spark, s, SOURCE_ORDER[0], root))


def corrected_rows_reload(spark: SparkSession, source_dir: str, corrections: DataFrame) -> DataFrame:
    """The order lines that a steward's corrections bring into the fact of a newly published warehouse."""
    s = _prepare(spark, source_dir)
    root = warehouse_root(spark, source_dir, f"corrected-{uuid.uuid4().hex[:12]}")
    before = load_warehouse(spark, s, root)
    return regained_lines(before, merge_corrections(spark, s, corrections, root))


def warehouse_parallel_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The surrogate keys of a new warehouse that all source databases load into at the same time.

    ``first_key`` is the key in the version that was published first, and ``fact_rows`` the
    number of fact rows with the final key.
    """
    s = _prepare(spark, source_dir)
    root = warehouse_root(spark, source_dir, f"parallel-{uuid.uuid4().hex[:12]}")
    with ThreadPoolExecutor(len(SOURCE_ORDER)) as pool:
        list(pool.map(lambda source_db: bring_in(spark, s, source_db, root), SOURCE_ORDER))
    store = WarehouseStore(spark, root)
    return marts.key_history(store.read_version(store.first_version()), store.read_published())


def sales_mart_from_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one wide sales table from the published warehouse, every key resolved to attributes."""
    mart = marts.sales_mart(_published_tables(spark, source_dir, _prepare(spark, source_dir)))
    return WarehouseStore(spark, warehouse_root(spark, source_dir, "sales_mart")).publish({"sales": mart})["sales"]


def incremental_sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide sales table of a new warehouse, updated after each of three loads.

    The first load has what the lowest-ranked source had entered by mid-1998, the second what all sources
    had by then, the third all rows.  ``changed_in_load`` tells which load last changed a line.
    """
    s = _prepare(spark, source_dir)
    entries = spark.read.parquet(f"{source_dir.rstrip('/')}/src_line_entries.parquet")
    root = warehouse_root(spark, source_dir, f"mart_loads-{uuid.uuid4().hex[:12]}")
    warehouse, mart = WarehouseStore(spark, f"{root}/warehouse"), WarehouseStore(spark, f"{root}/sales")
    with removed_afterwards(spark):
        early = marts.entered_before(s, entries, BATCH_CUTOFF)
        first = early.only(SOURCE_ORDER[-1])
        for part in (first.replace(scope=f"{first.scope} {early.scope}"), early, s):
            load_warehouse(spark, part, warehouse.root)
            sales = update_sales_mart(warehouse, mart)
    return sales


def closed_year_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of orders up to 1997 that entered or left the fact after that year was closed, with their revenue."""
    s = _prepare(spark, source_dir)
    entries = spark.read.parquet(f"{source_dir.rstrip('/')}/src_line_entries.parquet")
    return marts.closed_year_restatement(spark, s, entries, _published_tables(spark, source_dir, s))


def as_written_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The original script's load, defects included, acting on the supplied findings log; publishes
    its dimensions, staging and fact and returns the fact rows."""
    s = _prepare(spark, source_dir)
    flagged = flag_sources_from_log(s, read_findings_log(spark, source_dir))
    tables = as_written.load_as_written(spark, s, flagged)
    store = WarehouseStore(spark, warehouse_root(spark, source_dir, "as_written"))
    return store.publish(tables)["fact_orders"]


def as_written_party_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer and supplier rows that the original script inserts, doubled and missing ones included."""
    s = _prepare(spark, source_dir)
    return as_written.party_dimension_rows(flag_sources_from_log(s, read_findings_log(spark, source_dir)))


def as_written_line_dispositions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source line's fate under the original script beside its fate under the default load."""
    s = _prepare(spark, source_dir)
    flagged = flag_sources_from_log(s, read_findings_log(spark, source_dir))
    lines = as_written.line_dispositions(s, flagged, as_written.dimensions_and_staging(spark, s, flagged))
    conformed = _published_tables(spark, source_dir, s)["line_dispositions"].select(
        "source_db", "row_id", F.col("disposition").alias("conformed"))
    return lines.join(conformed, ["source_db", "row_id"]).select(
        "source_db", "row_id", "OrderID", "ProductID", F.col("disposition").alias("as_written"), "conformed", "fact_rows")


def explain_fact_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source line with the disposition that explains whether and why it was lost."""
    return _warehouse(spark, source_dir)[1].dispositions


def fact_incremental_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact loaded in two batches by entry time, each merged into the published fact by
    line_row_id; the second batch is merged twice to show the merge is idempotent."""
    from starweave.plans.incremental import incremental_fact_load
    s = _prepare(spark, source_dir)
    return incremental_fact_load(spark, s, warehouse_root(spark, source_dir, "incremental"))


# --- reports ----------------------------------------------------------------

def revenue_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue by product category and order year."""
    return reports.revenue_by_category_year(_warehouse(spark, source_dir)[1])


def revenue_by_country_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders by customer country and quarter."""
    return reports.revenue_by_country_quarter(_warehouse(spark, source_dir)[1])


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten products by revenue per year, ties kept."""
    return reports.top_products_by_revenue(_warehouse(spark, source_dir)[1])


def supplier_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each supplier's revenue and share of all revenue."""
    return reports.supplier_revenue_share(_warehouse(spark, source_dir)[1])


def shipper_on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: staged, shipped and on-time orders."""
    return reports.shipper_on_time_rate(_warehouse(spark, source_dir)[1])


def freight_ratio_by_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight against goods value per carrier."""
    return reports.freight_ratio_by_shipper(_warehouse(spark, source_dir)[1])


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order, orders and revenue per customer."""
    return reports.customer_order_history(_warehouse(spark, source_dir)[1])


def employee_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees ranked by loaded revenue."""
    return reports.employee_sales_ranking(_warehouse(spark, source_dir)[1])


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unshipped staged orders per carrier code."""
    return reports.open_order_backlog(_warehouse(spark, source_dir)[1])


def daily_revenue_late_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue counting only orders entered within 30 days; late entries apart.

    The entry times come from the orders read as a stream; a later run reads only new files.
    """
    s, wh = _warehouse(spark, source_dir)
    root = _stream_root(spark, source_dir, "order_entries", s.orders)
    start_order_entries(spark, _stream(spark, source_dir, "src_orders"), f"{root}/log", f"{root}/checkpoint").awaitTermination()
    return reports.daily_revenue_late_cutoff(wh, order_entries(spark, f"{root}/log").rows())


def line_loss_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source lines per order month and disposition."""
    s, wh = _warehouse(spark, source_dir)
    return reports.line_loss_by_month(wh, s.orders)


def rule_rejection_trial(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the fact would lose or gain if each rule that now allows or fixes rows rejected them."""
    return trials.rule_rejection_trial(_prepare(spark, source_dir))


# --- data quality, audits and checks -----------------------------------------

def dq_findings_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings per source, table, rule and action beside the table's rows."""
    s = _prepare(spark, source_dir)
    return audits.dq_findings_summary(rules.build_findings(s), s)


def dq_log_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """The supplied findings log, names normalised, duplicates removed."""
    return normalize_log(read_findings_log(spark, source_dir))


def dq_log_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplied findings against evaluated findings, per source, table and rule."""
    s = _prepare(spark, source_dir)
    return audits.dq_log_reconcile(normalize_log(read_findings_log(spark, source_dir)), rules.build_findings(s))


def dq_findings_review_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to 25 findings per table and rule for review by hand."""
    return audits.dq_findings_review_sample(rules.build_findings(_prepare(spark, source_dir)))


def source_schema_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source text values longer than declared, published as a quarantine table."""
    s = _prepare(spark, source_dir)
    store = WarehouseStore(spark, warehouse_root(spark, source_dir, "quarantine"))
    return store.publish({"quarantine_overlength": audits.source_schema_validation(s)})["quarantine_overlength"]


def source_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or missing natural keys within each source table."""
    return audits.source_key_check(_prepare(spark, source_dir))


def warehouse_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key and not-null violations of the published warehouse (loading it first if needed)."""
    return audits.warehouse_constraint_check(_published_tables(spark, source_dir, _prepare(spark, source_dir)))


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source row counts beside the warehouse tables they feed."""
    s, wh = _warehouse(spark, source_dir)
    return audits.reconcile_counts(s, wh)


def audit_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking rules 1 to 4 before and after the load."""
    s, wh = _warehouse(spark, source_dir)
    return audits.audit_before_after(s, wh)


def trace_flagged_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged keys of rules 5 and 7 to 11 and whether they reached the warehouse."""
    s, wh = _warehouse(spark, source_dir)
    return audits.trace_flagged_keys(replace(wh, flagged=rules.evaluate_rules(s)))


def audit_dimension_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension values with no source counterpart."""
    s, wh = _warehouse(spark, source_dir)
    return audits.audit_dimension_lineage(s, wh)


def audit_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values the load repaired in the dimensions."""
    s, wh = _warehouse(spark, source_dir)
    return audits.audit_fixes(replace(wh, flagged=rules.evaluate_rules(s)))


# --- profiles ---------------------------------------------------------------

def cross_source_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys in both sources and the attributes their copies disagree on."""
    return profiles.cross_source_duplicate_keys(_prepare(spark, source_dir))


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, distinct values, lengths and extremes of every source column, per database."""
    return profiles.source_column_profile(_prepare(spark, source_dir))


def postal_shape_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postal code shapes per standardised country."""
    s = _prepare(spark, source_dir)
    return profiles.postal_shape_profile(s.customers, s.suppliers)


def approx_distinct_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per ship country."""
    return profiles.approx_distinct_customers_by_country(_prepare(spark, source_dir).orders)


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line value."""
    return profiles.approx_line_value_quantiles(_prepare(spark, source_dir).lines)


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of order lines."""
    return profiles.approx_heavy_hitter_products(_prepare(spark, source_dir).lines)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows grouped into real customers through shared codes, phones or name and city."""
    return profiles.customer_identity_clusters(spark, _prepare(spark, source_dir).customers)


def freight_anomaly_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders scored against the usual freight of their carrier, destination and value."""
    s = _prepare(spark, source_dir)
    return profiles.freight_anomaly_model(s.orders, s.lines, s.shippers)


# --- streaming --------------------------------------------------------------
#
# Each streaming job reads the order tables of the source folder as streams,
# runs until they are exhausted (an available-now trigger) and returns the
# table it keeps current.  Progress lives under the job's warehouse root, so
# calling a job again resumes from where the last run ended.  If a file that was
# read has been replaced since, the job starts again from nothing.

def _stream_root(spark: SparkSession, source_dir: str, job: str, *tables: DataFrame) -> str:
    return progress_folder(spark, warehouse_root(spark, source_dir, job), list(tables))


def _stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_source_stream(spark, table_stream_path(source_dir, table), table)


def order_line_stream_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules 2, 3 and 7 evaluated on the order lines as they stream in, appended to a findings log."""
    s = _prepare(spark, source_dir)
    root = _stream_root(spark, source_dir, "line_stream_findings", s.lines)
    start_line_findings(_stream(spark, source_dir, "src_order_details"), s.products, f"{root}/log",
                        f"{root}/checkpoint").awaitTermination()
    return read_line_findings(spark, f"{root}/log")


def order_stream_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules 8 to 11 kept current as order headers and lines stream in."""
    s = _prepare(spark, source_dir)
    root = _stream_root(spark, source_dir, "order_stream_findings", s.orders, s.lines)
    start_order_findings(spark, _stream(spark, source_dir, "src_orders"),
                         _stream(spark, source_dir, "src_order_details"), s.customers, s.shippers,
                         f"{root}/findings", f"{root}/checkpoint").awaitTermination()
    return read_order_findings(spark, f"{root}/findings")


def order_stream_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """stage_orders kept current as order headers stream in; higher-ranked copies replace lower ones."""
    s = _prepare(spark, source_dir)
    root = _stream_root(spark, source_dir, "order_stream_staging", s.orders)
    start_staging(spark, _stream(spark, source_dir, "src_orders"), s.customers, s.shippers,
                  f"{root}/stage_orders", f"{root}/checkpoint").awaitTermination()
    return read_staging(spark, f"{root}/stage_orders")


def fact_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """fact_orders kept current as order headers and lines stream in, late rows and cascades included."""
    s = _prepare(spark, source_dir)
    root = _stream_root(spark, source_dir, "fact_stream_by_order", s.orders, s.lines)
    fact = FactStream(spark, s, publish_dimensions(spark, s, f"{root}/dimensions"), f"{root}/fact")
    fact.catch_up()
    start_fact_stream(spark, _stream(spark, source_dir, "src_orders"), _stream(spark, source_dir, "src_order_details"),
                      fact, f"{root}/checkpoint").awaitTermination()
    return fact.current()


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per day of entry and days since their order's date, kept current as both stream in."""
    s = _prepare(spark, source_dir)
    entries = spark.read.parquet(f"{source_dir.rstrip('/')}/src_line_entries.parquet")
    root = _stream_root(spark, source_dir, "late_lines", s.orders, s.lines, entries)
    start_arrivals(spark, _stream(spark, source_dir, "src_orders"), _stream(spark, source_dir, "src_order_details"),
                   entries, f"{root}/log", f"{root}/checkpoint").awaitTermination()
    return read_late_line_report(spark, f"{root}/log")
