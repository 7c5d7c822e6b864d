"""The original load, defects included, for parity checks against the old warehouse.

The default loads fix the original script's row-level defects.  This module
reproduces what the script actually loads, acting on a supplied findings log
as the script does, so that a new warehouse can be compared with the one it
replaces and every difference traced to a known defect:

- Customers and suppliers are appended from every source, once with a
  standardised country and once as they are, depending on their findings.  A
  natural key may so have several dimension rows, and its fact rows repeat.
- A rule 9, 10 or 11 finding readmits an order that rule 8 rejected; a missing
  ship date becomes 2017-10-27, which is outside the calendar, so the order's
  lines never load.
- The fact joins the shipper on the raw ShipVia, so repaired orders drop out,
  and joins staging on OrderID alone.
- A rule 3 finding readmits a line of an order whose other line was rejected,
  and also the rejected line itself when it carries rule 3.
- Dates match the calendar with their time of day.
- A later source's rule 12 finding upper-cases the name of a product whichever
  source loaded it.
- The fact is merged on (product, customer, supplier, order date) keys: where
  both sources offer a row, the first source's stays and takes the later one's
  ``OrderID``.  Where one source offers several rows for a key, the original
  statement fails; here they are all loaded, and ``merge_conflicts`` lists the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.dates import CALENDAR_END, CALENDAR_START, UNKNOWN_DATE, UNKNOWN_DATE_KEY
from starweave.functions.money import discount4, line_total
from starweave.functions.text import code_key, country_alias_target, full_upper
from starweave.operators.actions import with_order_cascade
from starweave.operators.keys import assign_surrogate_keys, first_by_source, source_rank
from starweave.operators.rules import FALLBACK_CARRIER, FlaggedSources, flag
from starweave.plans.dimensions import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    STAGE_COLUMNS,
    SUPPLIER_COLUMNS,
    product_category_join,
)
from starweave.plans.facts import FACT_COLUMNS, shippers_by_source
from starweave.sources.scratch import save_and_reload, splittable
from starweave.sources.tables import SOURCE_ORDER, Sources

# The ship date the original writes on orders without one; it lies outside the calendar.
DEFAULT_SHIP_DATE = dt.datetime(2017, 10, 27)

MERGE_KEY = ["ProductKey", "CustomerKey", "SupplierKey", "OrderDateKey"]


def exact_date_key(ts: Column) -> Column:
    """TimeKey of a timestamp that is exactly a calendar day's midnight; NULL otherwise."""
    d = F.to_date(ts)
    midnight = ts == d.cast("timestamp_ntz")
    key = (
        F.when(d.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)), F.datediff(d, F.lit(CALENDAR_START)))
        .when(d == F.lit(UNKNOWN_DATE), F.lit(UNKNOWN_DATE_KEY))
    )
    return F.when(midnight, key).cast("int")


def party_forms(flagged: DataFrame) -> DataFrame:
    """The rows that the original inserts for every customer or supplier row, ``_form`` telling them apart.

    An alias with a rule 4 or 5 finding gives a row with the standard country, and a
    row without a rule 4 finding gives one as it is: none, one or both.
    """
    target = country_alias_target("Country")
    forms = F.array_compact(F.array(
        F.when((F.col(flag(4)) | F.col(flag(5))) & target.isNotNull(),
               F.struct(F.lit(1).alias("form"), target.alias("Country"))),
        F.when(~F.col(flag(4)), F.struct(F.lit(2).alias("form"), F.col("Country").alias("Country")))))
    return flagged.withColumn("_inserted", F.explode(forms)).withColumns(
        {"Country": F.col("_inserted.Country"), "_form": F.col("_inserted.form")}).drop("_inserted")


def party_dimension_rows(flagged: FlaggedSources) -> DataFrame:
    """All customer and supplier rows that the original inserts, in one list."""
    def rows(party: str, df: DataFrame, key: str) -> DataFrame:
        return party_forms(df).select(F.lit(party).alias("party"), "source_db", "row_id",
                                      F.col(key).cast("string").alias("natural_key"), "Country")
    return rows("customers", flagged.customers, "CustomerID").unionAll(
        rows("suppliers", flagged.suppliers, "SupplierID"))


def appended_parties(spark: SparkSession, flagged: DataFrame, columns: list[str], key_name: str) -> DataFrame:
    """The party rows of every source, with surrogate keys."""
    rows = party_forms(flagged).withColumn(
        "_row_key", F.concat_ws("|", F.lpad(source_rank().cast("string"), 4, "0"), "row_id", "_form"))
    keys = assign_surrogate_keys(spark, rows.select("_row_key").distinct(), "_row_key", key_name)
    return rows.join(keys, "_row_key").select(key_name, "source_db", *columns)


def products_as_written(spark: SparkSession, flagged_products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per ProductID from the first source with an accepted copy; a rule 12 finding
    in that source or any later one upper-cases the name, the last such source winning."""
    accepted = flagged_products.where(~(F.col(flag(1)) | F.col(flag(6))))
    rows = product_category_join(accepted, categories).withColumn("_rank", source_rank())
    win = first_by_source(rows.drop("CategoryID", "SupplierID"), ["ProductID"])
    renames = flagged_products.where(F.col(flag(12))).groupBy(
        F.col("ProductID").alias("_renamed"), source_rank().alias("_name_rank")).agg(
        F.min_by("ProductName", "row_id").alias("_name"))
    joined = win.join(renames, (F.col("ProductID") == F.col("_renamed")) & (F.col("_name_rank") >= F.col("_rank")), "left")
    last = joined.groupBy("ProductID").agg(
        F.first(F.struct(*[c for c in PRODUCT_COLUMNS if c != "ProductID"])).alias("_p"),
        F.max_by("_name", "_name_rank").alias("_name"),
    )
    out = last.select("ProductID", "_p.*", "_name").withColumn(
        "ProductName", F.when(F.col("_name").isNotNull(), full_upper("_name")).otherwise(F.col("ProductName"))
    )
    keys = assign_surrogate_keys(spark, out.select("ProductID"), "ProductID", "ProductKey")
    return out.join(keys, "ProductID").select("ProductKey", *PRODUCT_COLUMNS)


def staging_as_written(flagged_orders: DataFrame, order: tuple[str, ...] = SOURCE_ORDER) -> DataFrame:
    """S_Orders as the original builds it, source by source, first staged copy of an OrderID winning.

    The original takes the first source in one step and every later one in two: orders with a
    repaired carrier, then the others.  An OrderID that an earlier step staged is left out, so the copy of
    the earliest step wins, and all steps are one aggregation.  Orders without an id are
    staged once by every step.
    """
    rank = source_rank("source_db", order)
    repaired = (rank > 0) & F.col(flag(9))
    accepted = ~F.col(flag(8)) | F.col(flag(10)) | F.col(flag(11)) | ((rank == 0) & F.col(flag(9)))
    steps = F.array_compact(F.array(F.when(repaired, 2 * rank - 1), F.when(accepted, 2 * rank)))
    unnamed = F.col("OrderID").isNull()
    rows = flagged_orders.where(F.col("source_db").isin(*order)).select(
        "row_id", *STAGE_COLUMNS, F.explode(F.when(unnamed, steps).otherwise(F.slice(steps, 1, 1))).alias("_step"))
    columns = [c for c in STAGE_COLUMNS if c != "OrderID"]
    won = rows.groupBy("OrderID", F.when(unnamed, F.col("_step")).alias("_apart")).agg(
        F.min_by(F.struct("_step", *columns), F.struct("_step", "row_id")).alias("_w")).select("OrderID", "_w.*")
    fixed = F.col("_step") % 2 == 1
    return won.withColumns({
        "ShipVia": F.when(fixed, F.lit(FALLBACK_CARRIER)).otherwise(F.col("ShipVia").cast("string")),
        "ShippedDate": F.when(fixed, F.col("ShippedDate")).otherwise(
            F.coalesce(F.col("ShippedDate"), F.lit(DEFAULT_SHIP_DATE).cast("timestamp_ntz"))),
    }).select(*STAGE_COLUMNS)


def _matches(dimension: DataFrame, key: Column, name: str) -> DataFrame:
    """How many dimension rows each key has."""
    return splittable(dimension.where(key.isNotNull()).groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias(name)))


def line_dispositions(sources: Sources, flagged: FlaggedSources, tables: dict[str, DataFrame]) -> DataFrame:
    """Every source line with the first reason that keeps it out of the original fact, or ``loaded``.

    ``tables`` holds the original's dimensions and staged orders.  ``fact_rows`` counts the
    rows the line offers.  Lookups by order are made on the headers, which are fewer than the lines.
    """
    first_row = lambda *columns: F.min_by(F.struct(*columns), F.col("row_id")).alias("_first")
    orders = sources.orders.groupBy("source_db", "OrderID").agg(
        first_row("CustomerID", "OrderDate", "RequiredDate", "ShipVia")).select("source_db", "OrderID", "_first.*")
    staged = tables["stage_orders"].select("OrderID", F.col("ShippedDate").alias("_shipped"), F.lit(True).alias("_staged"))
    customers = _matches(tables["dim_customers"], code_key("CustomerID"), "_customers")
    shippers = shippers_by_source(sources.shippers).select(
        "source_db", F.col("ShipperID").alias("ShipVia"), F.col("CompanyName").alias("ShipperCompany"),
        F.col("Phone").alias("ShipperPhone"), F.lit(True).alias("_shipper"))
    orders = (
        orders.join(staged, "OrderID", "left")
        .join(customers, code_key("CustomerID") == F.col("_key"), "left").drop("_key")
        .join(F.broadcast(shippers), ["source_db", "ShipVia"], "left")
        .select("source_db", "OrderID", "CustomerID", "_staged", "_customers", "_shipper", "ShipperCompany", "ShipperPhone",
                exact_date_key(F.col("OrderDate")).alias("OrderDateKey"),
                exact_date_key(F.col("RequiredDate")).alias("RequiredDateKey"),
                exact_date_key(F.col("_shipped")).alias("ShippedDateKey")))

    known = sources.suppliers.select("source_db", "SupplierID").distinct().withColumn("_known", F.lit(True))
    products = (
        sources.products.groupBy("source_db", "ProductID").agg(first_row("SupplierID")).select(
            "source_db", "ProductID", "_first.SupplierID")
        .join(tables["dim_products"].select("ProductID", "ProductKey"), "ProductID", "left")
        .join(known, ["source_db", "SupplierID"], "left")
        .join(_matches(tables["dim_suppliers"], F.col("SupplierID"), "_suppliers"), F.col("SupplierID") == F.col("_key"),
              "left").drop("_key"))

    df = with_order_cascade(flagged.lines).join(splittable(orders), ["source_db", "OrderID"], "left").join(
        splittable(products), ["source_db", "ProductID"], "left")
    exempt = F.col(flag(3))
    reason = (
        F.when((F.col(flag(2)) | F.col(flag(7))) & ~exempt, "line_rejected")
        .when(F.col("order_bad") & ~exempt, "order_cascade")
        .when(F.col("_staged").isNull(), "order_not_staged")
        .when(F.col("_customers").isNull(), "no_customer")
        .when(F.col("ProductKey").isNull(), "no_product")
        .when(F.col("_known").isNull() | F.col("_suppliers").isNull(), "no_supplier")
        .when(F.col("_shipper").isNull(), "no_shipper")
        .when(F.col("OrderDateKey").isNull() | F.col("RequiredDateKey").isNull() | F.col("ShippedDateKey").isNull(),
              "no_date")
        .otherwise("loaded"))
    return df.withColumn("disposition", reason).select(
        "source_db", "row_id", "OrderID", "ProductID", "disposition",
        F.when(F.col("disposition") == "loaded", F.col("_customers") * F.col("_suppliers")).otherwise(0).cast("long")
        .alias("fact_rows"),
        "CustomerID", "SupplierID", "ProductKey", "OrderDateKey", "RequiredDateKey", "ShippedDateKey", "UnitPrice",
        "Quantity", "Discount", "ShipperCompany", "ShipperPhone")


def offered_rows(lines: DataFrame, dim_customers: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    """The rows that loaded lines offer to the fact: one per matching customer row and supplier row."""
    loaded = lines.where(F.col("disposition") == "loaded")
    customers = dim_customers.select(code_key("CustomerID").alias("_code"), "CustomerKey")
    return loaded.join(customers, code_key("CustomerID") == F.col("_code")).join(
        dim_suppliers.select("SupplierID", "SupplierKey"), "SupplierID").select(
        "source_db", F.col("row_id").alias("line_row_id"), *MERGE_KEY, "RequiredDateKey", "ShippedDateKey", "OrderID",
        "UnitPrice", "Quantity", discount4("Discount").alias("Discount"),
        line_total("Quantity", "UnitPrice", "Discount").alias("TotalPrice"), "ShipperCompany", "ShipperPhone",
    ).select(*FACT_COLUMNS)


def merge_offers(rows: DataFrame, order: tuple[str, ...] = SOURCE_ORDER) -> tuple[DataFrame, DataFrame]:
    """The merged fact, and the merge keys for which one source offers several rows.

    Few keys have several rows.  They are found once and saved, so that the fact need not be shuffled to meet them.
    """
    offers = [F.count_if(F.col("source_db") == src).alias(f"rows_{src}") for src in order]
    keys = rows.groupBy(*MERGE_KEY).agg(
        *offers, F.min(source_rank()).alias("_first"), F.max_by("OrderID", source_rank()).alias("_last_id"))
    several = F.greatest(*[F.col(f"rows_{src}") for src in order]) > 1
    keys = save_and_reload(keys.where(sum(F.col(f"rows_{src}") for src in order) > 1))
    shared = save_and_reload(keys.where(~several & (F.col("_first") < len(order) - 1)))
    merged = rows.join(shared.select(*MERGE_KEY, "_first", "_last_id"), MERGE_KEY, "left").where(
        F.col("_first").isNull() | (source_rank() == F.col("_first"))).withColumn(
        "OrderID", F.coalesce("_last_id", "OrderID"))
    return merged.select(*FACT_COLUMNS), keys.where(several).drop("_first", "_last_id")


def dimensions_and_staging(spark: SparkSession, sources: Sources, flagged: FlaggedSources) -> dict[str, DataFrame]:
    """The original's dimensions and staged orders."""
    return {
        "dim_customers": save_and_reload(appended_parties(spark, flagged.customers, CUSTOMER_COLUMNS, "CustomerKey")),
        "dim_suppliers": save_and_reload(appended_parties(spark, flagged.suppliers, SUPPLIER_COLUMNS, "SupplierKey")),
        "dim_products": save_and_reload(products_as_written(spark, flagged.products, sources.categories)),
        "stage_orders": save_and_reload(staging_as_written(flagged.orders)),
    }


def load_as_written(spark: SparkSession, sources: Sources, flagged: FlaggedSources) -> dict[str, DataFrame]:
    """The original warehouse: dimensions, staging and fact, defects included."""
    tables = dimensions_and_staging(spark, sources, flagged)
    lines = line_dispositions(sources, flagged, tables)
    offered = save_and_reload(offered_rows(lines, tables["dim_customers"], tables["dim_suppliers"]))
    fact, conflicts = merge_offers(offered)
    return tables | {"fact_orders": fact, "merge_conflicts": conflicts}
