"""The twelve data-quality rules, evaluated as flag columns.

Each rule looks only within the row's own ``source_db``.  A rule is a boolean
column ``r<N>`` added to the table it checks; it is never NULL (a predicate
that is NULL does not fire).  Evaluating every rule of a table in one pass
keeps one scan per table, and the loads read the flags straight off the rows
instead of joining a log back on ``row_id``.  The findings log is the flags
exploded into one row per (row, rule) that fires.

Reference lookups (category, supplier, product, customer, shipper) are left
joins against the distinct keys of the parent table of the same source.  Only
categories and shippers, which do not grow with the data, are broadcast;
every other join is left to the planner, which broadcasts at run time only
when the measured side is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.sources.scratch import save_and_reload, splittable
from starweave.functions.money import exact_sum, line_total
from starweave.functions.text import code_key, country_alias_target, full_upper, has_name_prefix, trimmed_length

REJECT, FIX, ALLOW = "reject", "fix", "allow"


@dataclass(frozen=True)
class Rule:
    number: int
    tables: tuple[str, ...]
    action: str
    description: str


# The rule book: number, table(s) checked, action taken, and what fires it.
RULES: dict[int, Rule] = {
    r.number: r
    for r in [
        Rule(1, ("products",), REJECT, "UnitPrice is NULL or negative"),
        Rule(2, ("order_details",), REJECT, "Quantity is NULL or at most 0"),
        Rule(3, ("order_details",), ALLOW, "Discount above 0.5 and UnitPrice above 300"),
        Rule(4, ("customers", "suppliers"), FIX, "Country is an alias of USA or UK"),
        Rule(5, ("customers", "suppliers"), ALLOW, "PostalCode is not 5 characters long"),
        Rule(6, ("products",), REJECT, "CategoryID or SupplierID is NULL or unknown"),
        Rule(7, ("order_details",), REJECT, "ProductID is NULL or unknown"),
        Rule(8, ("orders",), REJECT, "customer NULL or unknown, or no ship address and city"),
        Rule(9, ("orders",), FIX, "ShipVia is NULL or unknown"),
        Rule(10, ("orders",), ALLOW, "Freight above the total of the order's lines"),
        Rule(11, ("orders",), FIX, "ShippedDate is NULL"),
        Rule(12, ("products",), FIX, "ProductName starts with A, F or M"),
    ]
}

TABLE_RULES: dict[str, tuple[int, ...]] = {
    "customers": (4, 5),
    "suppliers": (4, 5),
    "products": (1, 6, 12),
    "orders": (8, 9, 10, 11),
    "order_details": (2, 3, 7),
}

# Fallback carrier written on orders whose shipper is missing or unknown (rule 9).
FALLBACK_CARRIER = "Unitec"


def flag(n: int) -> str:
    """Name of the flag column of rule ``n``."""
    return f"r{n}"


def _hit_join(df: DataFrame, parents: DataFrame, left_key: Column, parent_key: Column, hit: str,
              broadcast: bool = False, extra: list[Column] | None = None) -> DataFrame:
    """Left-join the distinct (source_db, key) pairs of ``parents``; ``hit`` is True on a match.

    Keys are de-duplicated on the parent side first, so the join never
    multiplies rows of ``df``.
    """
    keys = (
        parents.select(F.col("source_db").alias("_k_src"), parent_key.alias("_k_key"), *(extra or []))
        .where(F.col("_k_key").isNotNull())
        .dropDuplicates(["_k_src", "_k_key"])
        .withColumn(hit, F.lit(True))
    )
    if broadcast:
        keys = F.broadcast(keys)
    elif not df.isStreaming:  # adaptive execution, which splits hot keys, is off in streams
        keys = splittable(keys)
    joined = df.join(keys, (F.col("source_db") == F.col("_k_src")) & (left_key == F.col("_k_key")), "left")
    return joined.drop("_k_src", "_k_key").withColumn(hit, F.coalesce(F.col(hit), F.lit(False)))


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# --- per-table flags --------------------------------------------------------

def party_flags(parties: DataFrame) -> DataFrame:
    """Rules 4 and 5 on customers or suppliers."""
    return parties.withColumns(
        {
            flag(4): country_alias_target("Country").isNotNull(),
            flag(5): _false_if_null(F.col("PostalCode").isNotNull() & (trimmed_length("PostalCode") != 5)),
        }
    )


def product_flags(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rules 1, 6 and 12 on products, with ``bad_category`` and ``bad_supplier`` detail."""
    df = _hit_join(products, categories, F.col("CategoryID"), F.col("CategoryID"), "_cat_hit", broadcast=True)
    df = _hit_join(df, suppliers, F.col("SupplierID"), F.col("SupplierID"), "_sup_hit")
    return df.withColumns(
        {
            "bad_category": F.col("CategoryID").isNull() | ~F.col("_cat_hit"),
            "bad_supplier": F.col("SupplierID").isNull() | ~F.col("_sup_hit"),
        }
    ).withColumns(
        {
            flag(1): _false_if_null(F.col("UnitPrice").isNull() | (F.col("UnitPrice") < 0)),
            flag(6): F.col("bad_category") | F.col("bad_supplier"),
            flag(12): _false_if_null(has_name_prefix("ProductName")),
        }
    ).drop("_cat_hit", "_sup_hit")


def line_row_flags(lines: DataFrame) -> DataFrame:
    """Rules 2 and 3, which need nothing but the line itself."""
    return lines.withColumns(
        {
            flag(2): F.col("Quantity").isNull() | _false_if_null(F.col("Quantity") <= 0),
            flag(3): _false_if_null((F.col("Discount").cast("double") > 0.5) & (F.col("UnitPrice") > 300)),
        }
    )


def product_keys(products: DataFrame) -> DataFrame:
    """Distinct (source_db, ProductID) of the source products: the parents of rule 7."""
    return products.select("source_db", "ProductID").where(F.col("ProductID").isNotNull()).dropDuplicates()


def line_flags(lines: DataFrame, products: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Rules 2, 3 and 7 on order lines.

    ``lookup`` may replace the plain product keys with a richer table keyed by
    (source_db, ProductID), one row per key, whose other columns are carried
    onto the lines; the fact load uses this to resolve product and supplier
    keys in the same join that checks rule 7.
    """
    keys = lookup if lookup is not None else product_keys(products)
    right = keys.withColumnRenamed("source_db", "_p_src").withColumnRenamed("ProductID", "_p_id").withColumn("_p_hit", F.lit(True))
    if not lines.isStreaming:  # adaptive execution, which splits hot products, is off in streams
        right = splittable(right)
    df = lines.join(right, (F.col("source_db") == F.col("_p_src")) & (F.col("ProductID") == F.col("_p_id")), "left")
    df = df.drop("_p_src", "_p_id").withColumn(flag(7), F.col("_p_hit").isNull()).drop("_p_hit")
    return line_row_flags(df)


def unknown_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct (source_db, ProductID) that lines name and the source's products lack, saved.

    They are few beside the lines and of known size, so joins to them need not shuffle the lines.
    """
    used = lines.where(F.col("ProductID").isNotNull()).select("source_db", "ProductID").distinct()
    return save_and_reload(used.join(product_keys(products), ["source_db", "ProductID"], "left_anti"))


def line_flags_by_unknown(lines: DataFrame, unknown: DataFrame) -> DataFrame:
    """``line_flags`` by the saved ``unknown_products`` of the lines."""
    right = unknown.select(F.col("source_db").alias("_u_src"), F.col("ProductID").alias("_u_id"), F.lit(True).alias("_unknown"))
    df = lines.join(right, (F.col("source_db") == F.col("_u_src")) & (F.col("ProductID") == F.col("_u_id")), "left")
    missing = F.col("source_db").isNull() | F.col("ProductID").isNull() | F.col("_unknown").isNotNull()
    return line_row_flags(df.withColumn(flag(7), missing).drop("_u_src", "_u_id", "_unknown"))


def unknown_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The distinct (source_db, customer code) that orders name and the source's customers lack, saved.

    As with ``unknown_products``, joins to these few rows need not shuffle the orders.
    """
    codes = lambda df: df.where(F.col("CustomerID").isNotNull()).select("source_db", code_key("CustomerID").alias("_code")).distinct()
    return save_and_reload(codes(orders).join(codes(customers), ["source_db", "_code"], "left_anti"))


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per (source_db, OrderID) of the lines: line count and exact total of the line values.

    Every line counts, whatever its findings; a NULL term is skipped, and the
    total is NULL when no term is complete.  Partial aggregation runs before
    the shuffle, so a very large order costs no more than a small one.
    """
    return lines.groupBy("source_db", "OrderID").agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum(line_total("Quantity", "UnitPrice", "Discount")).alias("lines_total"),
    )


def _with_known_customer(orders: DataFrame, unknown: DataFrame) -> DataFrame:
    """``_cust_hit`` on orders, by their saved ``unknown_customers``."""
    right = unknown.select(F.col("source_db").alias("_u_src"), F.col("_code").alias("_u_code"), F.lit(True).alias("_unknown"))
    df = orders.join(right, (F.col("source_db") == F.col("_u_src")) & (code_key("CustomerID") == F.col("_u_code")), "left")
    hit = F.col("source_db").isNotNull() & F.col("CustomerID").isNotNull() & F.col("_unknown").isNull()
    return df.withColumn("_cust_hit", hit).drop("_u_src", "_u_code", "_unknown")


def order_header_flags(orders: DataFrame, customers: DataFrame, shippers: DataFrame,
                       unknown: DataFrame | None = None) -> DataFrame:
    """Rules 8, 9 and 11, which need only the order header and the fixed customer and shipper
    tables, with ``bad_customer``, ``no_address`` and ``ship_reason`` detail.  Each header's
    flags are final when it arrives, so streams evaluate them row by row.  ``unknown`` may hold
    the orders' ``unknown_customers``."""
    df = _hit_join(orders, customers, code_key("CustomerID"), code_key("CustomerID"), "_cust_hit") if unknown is None else (
        _with_known_customer(orders, unknown))
    df = _hit_join(df, shippers, F.col("ShipVia"), F.col("ShipperID"), "_ship_hit", broadcast=True)
    df = df.withColumns(
        {
            "bad_customer": F.col("CustomerID").isNull() | ~F.col("_cust_hit"),
            "no_address": F.col("ShipAddress").isNull() & F.col("ShipCity").isNull(),
            "ship_reason": F.when(F.col("ShipVia").isNull(), F.lit("missing")).when(~F.col("_ship_hit"), F.lit("unknown")),
        }
    )
    return df.withColumns(
        {
            flag(8): F.col("bad_customer") | F.col("no_address"),
            flag(9): F.col("ship_reason").isNotNull(),
            flag(11): F.col("ShippedDate").isNull(),
        }
    ).drop("_cust_hit", "_ship_hit")


def freight_over_total(freight: Column, lines_total: Column) -> Column:
    """Rule 10: Freight above the total of the order's lines; an order without a complete
    line value never fires."""
    return _false_if_null(freight > lines_total)


def order_flags(orders: DataFrame, customers: DataFrame, shippers: DataFrame, lines: DataFrame,
                unknown: DataFrame | None = None) -> DataFrame:
    """Rules 8 to 11 on order headers, with ``bad_customer``, ``no_address``, ``ship_reason``
    and ``lines_total`` detail."""
    df = order_header_flags(orders, customers, shippers, unknown)
    totals = order_line_totals(lines).select(
        F.col("source_db").alias("_t_src"), F.col("OrderID").alias("_t_id"), "lines_total"
    )
    df = df.join(totals, (F.col("source_db") == F.col("_t_src")) & (F.col("OrderID") == F.col("_t_id")), "left").drop(
        "_t_src", "_t_id"
    )
    return df.withColumn(flag(10), freight_over_total(F.col("Freight"), F.col("lines_total")))


# --- findings log -----------------------------------------------------------

def action_of(rule_col: str, declared: tuple[Rule, ...] = ()) -> Column:
    """The action of the rule numbered in column ``rule_col`` (one SQL CASE over the rule book)."""
    branches = " ".join(f"WHEN {r.number} THEN '{r.action}'" for r in (*RULES.values(), *declared))
    return F.expr(f"CASE `{rule_col}` {branches} END")


def findings_from_flags(flagged: DataFrame, table_name: str, rules: tuple[int, ...] | None = None,
                        declared: tuple[Rule, ...] = ()) -> DataFrame:
    """One finding row per (row, rule) whose flag is set, ``declared`` rules of the table included."""
    rules = (rules or TABLE_RULES[table_name]) + tuple(r.number for r in declared if table_name in r.tables)
    fired = F.array_compact(F.array(*[F.when(F.col(flag(n)), F.lit(n)) for n in rules]))
    out = flagged.select("source_db", F.lit(table_name).alias("table_name"), "row_id", F.explode(fired).alias("rule_no"))
    return out.withColumn("rule_no", F.col("rule_no").cast("int")).withColumn("action", action_of("rule_no", declared))


@dataclass(frozen=True)
class FlaggedSources:
    """Every source table with its rule flags attached."""

    customers: DataFrame
    suppliers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    #: Rules beside the built-in ones whose flags the tables carry.
    declared: tuple[Rule, ...] = ()

    def findings(self) -> DataFrame:
        parts = [
            findings_from_flags(self.customers, "customers", declared=self.declared),
            findings_from_flags(self.suppliers, "suppliers", declared=self.declared),
            findings_from_flags(self.products, "products", declared=self.declared),
            findings_from_flags(self.orders, "orders", declared=self.declared),
            findings_from_flags(self.lines, "order_details", declared=self.declared),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def evaluate_rules(sources, unknown: DataFrame | None = None, strangers: DataFrame | None = None) -> FlaggedSources:
    """Evaluate all twelve rules on every source row; ``unknown`` may hold the lines' ``unknown_products``
    and ``strangers`` the orders' ``unknown_customers``."""
    return FlaggedSources(
        customers=party_flags(sources.customers),
        suppliers=party_flags(sources.suppliers),
        products=product_flags(sources.products, sources.categories, sources.suppliers),
        orders=order_flags(sources.orders, sources.customers, sources.shippers, sources.lines, strangers),
        lines=line_flags(sources.lines, sources.products) if unknown is None else line_flags_by_unknown(sources.lines, unknown),
    )


def build_findings(sources) -> DataFrame:
    """The findings log: one row per source row and rule that fires."""
    return evaluate_rules(sources).findings()


# --- per-rule detail views --------------------------------------------------

def rule_product_price(products: DataFrame) -> DataFrame:
    """Rule 1 detail: products whose UnitPrice is NULL or negative."""
    return products.where(F.col("UnitPrice").isNull() | (F.col("UnitPrice") < 0)).select(
        "source_db", "row_id", "ProductID", "UnitPrice"
    )


def rule_line_quantity(lines: DataFrame) -> DataFrame:
    """Rule 2 detail: lines whose Quantity is NULL or at most 0."""
    return line_row_flags(lines).where(F.col(flag(2))).select("source_db", "row_id", "OrderID", "ProductID", "Quantity")


def rule_high_discount(lines: DataFrame) -> DataFrame:
    """Rule 3 detail: lines with Discount above 0.5 on a UnitPrice above 300."""
    return line_row_flags(lines).where(F.col(flag(3))).select(
        "source_db", "row_id", "OrderID", "ProductID", "UnitPrice", "Discount"
    )


def _parties(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    c = customers.select(F.lit("customers").alias("party"), "source_db", "row_id",
                         F.col("CustomerID").alias("natural_key"), "Country", "PostalCode")
    s = suppliers.select(F.lit("suppliers").alias("party"), "source_db", "row_id",
                         F.col("SupplierID").cast("string").alias("natural_key"), "Country", "PostalCode")
    return c.unionByName(s)


def rule_country_alias(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rule 4 detail: customer and supplier rows whose Country is a USA or UK alias."""
    p = _parties(customers, suppliers).withColumn("canonical", country_alias_target("Country"))
    return p.where(F.col("canonical").isNotNull()).select(
        "party", "source_db", "row_id", "natural_key", "Country", "canonical"
    )


def rule_postal_length(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rule 5 detail: customer and supplier rows whose PostalCode is not 5 characters."""
    p = _parties(customers, suppliers).withColumn("code_length", trimmed_length("PostalCode").cast("int"))
    return p.where(F.col("PostalCode").isNotNull() & (F.col("code_length") != 5)).select(
        "party", "source_db", "row_id", "natural_key", "PostalCode", "code_length"
    )


def rule_product_references(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rule 6 detail: products with a missing or unknown category or supplier."""
    return product_flags(products, categories, suppliers).where(F.col(flag(6))).select(
        "source_db", "row_id", "ProductID", "bad_category", "bad_supplier"
    )


def rule_line_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rule 7 detail: lines whose ProductID is NULL or not a product of their source."""
    return line_flags(lines, products).where(F.col(flag(7))).select("source_db", "row_id", "OrderID", "ProductID")


def rule_order_customer_address(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rule 8 detail: orders with a missing or unknown customer, or neither address nor city."""
    df = _hit_join(orders, customers, code_key("CustomerID"), code_key("CustomerID"), "_cust_hit")
    df = df.withColumns(
        {
            "bad_customer": F.col("CustomerID").isNull() | ~F.col("_cust_hit"),
            "no_address": F.col("ShipAddress").isNull() & F.col("ShipCity").isNull(),
        }
    )
    return df.where(F.col("bad_customer") | F.col("no_address")).select(
        "source_db", "row_id", "OrderID", "bad_customer", "no_address"
    )


def rule_order_shipper(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Rule 9 detail: orders whose ShipVia is NULL (missing) or not a shipper of their source (unknown)."""
    df = _hit_join(orders, shippers, F.col("ShipVia"), F.col("ShipperID"), "_ship_hit", broadcast=True)
    reason = F.when(F.col("ShipVia").isNull(), F.lit("missing")).when(~F.col("_ship_hit"), F.lit("unknown"))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "source_db", "row_id", "OrderID", "ShipVia", "reason"
    )


def rule_freight_over_total(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Rule 10 detail: orders whose Freight exceeds the total of their own lines."""
    totals = order_line_totals(lines).select(
        F.col("source_db").alias("_t_src"), F.col("OrderID").alias("_t_id"), "lines_total"
    )
    df = orders.join(totals, (F.col("source_db") == F.col("_t_src")) & (F.col("OrderID") == F.col("_t_id")), "inner")
    return df.where(F.col("Freight") > F.col("lines_total")).select(
        "source_db", "row_id", "OrderID", "Freight", "lines_total"
    )


def rule_missing_ship_date(orders: DataFrame) -> DataFrame:
    """Rule 11 detail: orders without a ShippedDate."""
    return orders.where(F.col("ShippedDate").isNull()).select("source_db", "row_id", "OrderID", "OrderDate")


def rule_product_name_prefix(products: DataFrame) -> DataFrame:
    """Rule 12 detail: products whose name starts with A, F or M, with the upper-cased name."""
    return products.where(_false_if_null(has_name_prefix("ProductName"))).select(
        "source_db", "row_id", "ProductID", "ProductName", full_upper("ProductName").alias("fixed_name")
    )
