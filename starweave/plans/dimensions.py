"""Dimension and staging loads.

Each load takes flagged source rows (rule flags attached, from the rule
engine or from a supplied log), applies its rules' actions, keeps one row per
natural key with the highest-ranked source winning, and attaches stable
surrogate keys.  Passing the previously published dimension as ``existing``
keeps every existing key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.actions import accepted_orders, accepted_products, ship_via_text, standardize_country
from starweave.operators.keys import first_by_source, first_of_few_repeats, keyed
from starweave.operators.rules import FALLBACK_CARRIER, flag
from starweave.functions.text import full_upper

PARTY_COLUMNS = ["CompanyName", "ContactName", "ContactTitle", "Address", "City", "Region", "PostalCode",
                 "Country", "Phone", "Fax"]
CUSTOMER_COLUMNS = ["CustomerID"] + PARTY_COLUMNS
SUPPLIER_COLUMNS = ["SupplierID"] + PARTY_COLUMNS + ["HomePage"]
PRODUCT_COLUMNS = ["ProductID", "ProductName", "QuantityPerUnit", "UnitPrice", "UnitsInStock", "UnitsOnOrder",
                   "ReorderLevel", "Discontinued", "CategoryName", "Description", "Picture"]
STAGE_COLUMNS = ["source_db", "OrderID", "CustomerID", "EmployeeID", "OrderDate", "RequiredDate", "ShippedDate",
                 "ShipVia", "Freight", "ShipName", "ShipAddress", "ShipCity", "ShipRegion", "ShipPostalCode",
                 "ShipCountry"]


def conformed_parties(flagged: DataFrame, columns: list[str]) -> DataFrame:
    """One row per natural key (first column), countries standardised on rule 4 rows."""
    key = columns[0]
    std = standardize_country(flagged).select("source_db", "row_id", *columns)
    return first_by_source(std, [key]).select(*columns)


def build_dim_customers(spark: SparkSession, flagged_customers: DataFrame,
                        existing: DataFrame | None = None) -> DataFrame:
    """dim_customers: CustomerKey plus the winning copy of each CustomerID; nothing is rejected."""
    rows = conformed_parties(flagged_customers, CUSTOMER_COLUMNS)
    return keyed(spark, rows, "CustomerID", "CustomerKey", existing)


def build_dim_suppliers(spark: SparkSession, flagged_suppliers: DataFrame,
                        existing: DataFrame | None = None) -> DataFrame:
    """dim_suppliers: SupplierKey plus the winning copy of each SupplierID; nothing is rejected."""
    rows = conformed_parties(flagged_suppliers, SUPPLIER_COLUMNS)
    return keyed(spark, rows, "SupplierID", "SupplierKey", existing)


def categories_by_source(categories: DataFrame) -> DataFrame:
    """One category row per (source_db, CategoryID), the smallest row_id winning a repeat."""
    picked = categories.groupBy("source_db", "CategoryID").agg(
        F.min_by(F.struct("CategoryName", "Description", "Picture"), F.col("row_id")).alias("_c")
    )
    return picked.select("source_db", "CategoryID", "_c.CategoryName", "_c.Description", "_c.Picture")


def product_category_join(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Source products with their own source's category folded in; unmatched products drop out.

    Categories do not grow with the data, so they are broadcast.
    """
    return products.join(F.broadcast(categories_by_source(categories)), ["source_db", "CategoryID"], "inner")


def dim_product_rows(flagged_products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per ProductID with an accepted row: the winning accepted copy, category folded
    in, the name upper-cased when rule 12 fired on that copy.

    Categories carry pictures, so they join the winning copies only."""
    known = categories.select("source_db", "CategoryID").distinct()
    acc = accepted_products(flagged_products).join(F.broadcast(known), known.columns, "left_semi")
    win = product_category_join(first_by_source(acc.drop("SupplierID"), ["ProductID"]), categories)
    win = win.withColumn(
        "ProductName", F.when(F.col(flag(12)), full_upper("ProductName")).otherwise(F.col("ProductName"))
    )
    return win.select(*PRODUCT_COLUMNS)


def build_dim_products(spark: SparkSession, flagged_products: DataFrame, categories: DataFrame,
                       existing: DataFrame | None = None) -> DataFrame:
    """dim_products with ProductKey."""
    return keyed(spark, dim_product_rows(flagged_products, categories), "ProductID", "ProductKey", existing)


def stage_order_rows(flagged_orders: DataFrame, few_repeats: bool = False) -> DataFrame:
    """Staged order headers with two working columns for the fact load.

    One row per OrderID with an accepted copy (no rule 8 finding); the
    accepted copy from the highest-ranked source wins.  ShipVia becomes text,
    the fallback carrier when rule 9 fired.  ``ship_via_id`` keeps the numeric
    ShipVia and ``r9`` the flag, for resolving the carrier.  With ``few_repeats`` only orders
    that have several accepted copies are grouped (not for streams).
    """
    acc = accepted_orders(flagged_orders).withColumn("ship_via_id", F.col("ShipVia"))
    acc = ship_via_text(acc)
    cols = [c for c in STAGE_COLUMNS if c not in ("source_db",)]
    acc = acc.select("source_db", "row_id", *cols, "ship_via_id", flag(9))
    win = first_of_few_repeats(acc, "OrderID") if few_repeats else first_by_source(acc, ["OrderID"])
    return win.select(*STAGE_COLUMNS, "ship_via_id", flag(9))


def stage_rows_from_table(stage_orders: DataFrame) -> DataFrame:
    """The rows of ``stage_order_rows``, recovered from the written stage_orders table."""
    return stage_orders.select(
        *STAGE_COLUMNS, F.expr("try_cast(ShipVia AS LONG)").alias("ship_via_id"),
        F.coalesce(F.col("ShipVia") == FALLBACK_CARRIER, F.lit(False)).alias(flag(9)))


def stage_orders_table(stage_rows: DataFrame) -> DataFrame:
    """The stage_orders table as published."""
    return stage_rows.select(*STAGE_COLUMNS)
