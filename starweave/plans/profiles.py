"""Profiles of the source data: duplicates across sources, postal code shapes,
approximate statistics, customer identity clusters and a freight model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.money import line_total
from starweave.functions.text import code_key, phone_digits, postal_shape, standardized_country
from starweave.operators.graph import connected_components
from starweave.plans.facts import shippers_by_source
from starweave.operators.rules import order_line_totals
from starweave.sources.scratch import save_and_reload, splittable
from starweave.sources.tables import SOURCE_TABLES, Sources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def country_standardize(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every customer and supplier row with its country before and after alias rewriting."""
    parts = [
        df.select(F.lit(party).alias("party"), "source_db", "row_id", F.col("Country").alias("country_before"),
                  standardized_country("Country").alias("country_after"))
        for party, df in (("customers", customers), ("suppliers", suppliers))
    ]
    return _union(parts)


def cross_source_duplicate_keys(sources: Sources, first: str = "oe_east", second: str = "oe_west") -> DataFrame:
    """Natural keys present in both sources, with the sorted list of attributes whose copies differ.

    NULL equals NULL; text compares exactly.  A key repeated within one source
    is represented by its copy with the smallest row_id.
    """
    specs = [("customers", sources.customers, "CustomerID"), ("suppliers", sources.suppliers, "SupplierID"),
             ("products", sources.products, "ProductID"), ("orders", sources.orders, "OrderID")]
    out = []
    for entity, df, key in specs:
        cols = [c for c in df.columns if c not in ("row_id", "source_db", key)]

        def one(src: str, tag: str) -> DataFrame:
            picked = df.where(F.col("source_db") == src).groupBy(key).agg(
                F.min_by(F.struct(*cols), F.col("row_id")).alias(tag))
            return picked

        a, b = one(first, "_a"), one(second, "_b")
        j = a.join(b, key)
        diffs = F.array_compact(F.array(*[
            F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in cols
        ]))
        out.append(j.select(F.lit(entity).alias("entity"), F.col(key).cast("string").alias("key_value"),
                            F.array_sort(diffs).alias("differing")))
    return _union(out)


def postal_shape_profile(customers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Postal code shapes per standardised country, with each shape's share of the country.

    The share's denominator is a window over the already aggregated
    (country, shape) rows, so each window partition holds one country's
    distinct shapes, not its rows.
    """
    parties = _union([df.select("PostalCode", "Country") for df in (customers, suppliers)])
    shaped = parties.where(F.col("PostalCode").isNotNull()).select(
        standardized_country("Country").alias("country"), postal_shape("PostalCode").alias("shape"))
    counted = shaped.groupBy("country", "shape").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("country"))
    return counted.withColumn("share", (F.col("rows") / total).cast("double"))


def approx_distinct_customers_by_country(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per ship country (HyperLogLog++ sketches)."""
    return orders.where(F.col("CustomerID").isNotNull()).groupBy(
        F.lower(F.trim("ShipCountry")).alias("country")
    ).agg(F.approx_count_distinct(code_key("CustomerID"), relative_error).alias("customers"))


def line_values(lines: DataFrame) -> DataFrame:
    """Quantity * UnitPrice * (1 - Discount) of lines with all three present and Quantity above 0."""
    ok = F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull() & F.col("Discount").isNotNull() & (
        F.col("Quantity") > 0)
    return lines.where(ok).select(line_total("Quantity", "UnitPrice", "Discount").alias("value"))


def approx_line_value_quantiles(lines: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of line value (Greenwald-Khanna summaries merged across tasks)."""
    est = line_values(lines).agg(F.percentile_approx("value", list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").cast("double").alias("q"), F.col("_p.value").cast("decimal(38,8)").alias("value"))


def approx_heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines with a ProductID.

    Counts per product are combined in each task before the shuffle, so the
    hottest product costs one partial count per task.  The counts are exact,
    which is within any error bound.
    """
    known = lines.where(F.col("ProductID").isNotNull())
    n = known.agg(F.count(F.lit(1))).scalar()
    per = known.groupBy("ProductID").agg(F.count(F.lit(1)).alias("lines"))
    return per.where(F.col("lines") >= F.lit(share) * n)


def customer_identity_clusters(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Group customer rows that belong to one real customer.

    Rows are linked by an equal customer code (case and trailing blanks
    ignored), the same phone digits (at least 7), or equal company name and
    city (trimmed, lower-cased).  Rows that share such a value are linked to the
    smallest row_id among them, not to each other, and the clusters are the
    connected components of those links, however long the chains are.
    """
    nodes = customers.select("row_id", "CustomerID", "Phone", "CompanyName", "City")
    digits = phone_digits("Phone")
    links = nodes.select(
        "row_id",
        F.array_compact(F.array(
            F.when(F.col("CustomerID").isNotNull(), F.concat(F.lit("c:"), code_key("CustomerID"))),
            F.when(F.length(digits) >= 7, F.concat(F.lit("p:"), digits)),
            F.when(F.col("CompanyName").isNotNull() & F.col("City").isNotNull(),
                   F.concat(F.lit("n:"), F.lower(F.trim("CompanyName")), F.lit("\u0000"), F.lower(F.trim("City")))),
        )).alias("_vals"),
    )
    edges = save_and_reload(links.select("row_id", F.explode("_vals").alias("value")))
    first = edges.groupBy("value").agg(F.min("row_id").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    reached = connected_components(edges.join(splittable(first), "value").select("row_id", "first"))
    labels = nodes.select("row_id").join(reached, F.col("row_id") == F.col("node"), "left").select(
        "row_id", F.coalesce("component", "row_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("row_id", F.col("label").alias("cluster_id"), "cluster_size")


def freight_anomaly_model(orders: DataFrame, lines: DataFrame, shippers: DataFrame,
                          threshold: float = 3.5, prior_orders: int = 20) -> DataFrame:
    """Learn the usual freight of an order and flag orders far from it.

    The model is robust and per segment: for each (carrier, destination
    country) the median and the median absolute deviation of
    log(freight / goods value) are learned; an order's score is its robust
    z-score (0.6745 * deviation / MAD).  Each segment's model is blended with the
    carrier's, which weighs as much as ``prior_orders`` orders of the segment.  Medians are approximate
    quantile sketches, so a segment never gathers its rows in one task.
    """
    totals = order_line_totals(lines)
    ships = shippers_by_source(shippers).select(
        "source_db", F.col("ShipperID").alias("ShipVia"), F.col("CompanyName").alias("carrier"))
    o = orders.join(totals, ["source_db", "OrderID"], "left").join(F.broadcast(ships), ["source_db", "ShipVia"], "left")
    o = o.withColumn("carrier", F.coalesce(F.col("carrier"), F.lit("(unknown)"))).withColumn(
        "country", F.lower(F.trim("ShipCountry")))
    usable = (F.col("Freight") > 0) & (F.col("lines_total") > 0)
    o = o.withColumn("_lr", F.when(usable, F.log(F.col("Freight").cast("double") / F.col("lines_total").cast("double"))))

    def model(keys: list[str], tag: str) -> DataFrame:
        med = o.where(F.col("_lr").isNotNull()).groupBy(*keys).agg(
            F.percentile_approx("_lr", 0.5, 1000).alias(f"{tag}_med"), F.count(F.lit(1)).alias(f"{tag}_n"))
        dev = o.join(med, keys).where(F.col("_lr").isNotNull()).groupBy(*keys).agg(
            F.percentile_approx(F.abs(F.col("_lr") - F.col(f"{tag}_med")), 0.5, 1000).alias(f"{tag}_mad"))
        return med.join(dev, keys)

    seg = model(["carrier", "country"], "s")
    car = model(["carrier"], "c")
    scored = o.join(seg, ["carrier", "country"], "left").join(car, ["carrier"], "left")
    own = F.coalesce(F.col("s_n") / (F.col("s_n") + prior_orders), F.lit(0.0))
    med, mad = (own * F.coalesce(f"s_{m}", f"c_{m}") + (1 - own) * F.col(f"c_{m}") for m in ("med", "mad"))
    score = F.when(mad > 0, F.lit(0.6745) * (F.col("_lr") - med) / mad)
    return scored.select(
        "source_db", "row_id", "OrderID", "carrier", "country", "Freight",
        F.col("lines_total").alias("goods_value"),
        (F.exp(med) * F.col("lines_total").cast("double")).alias("expected_freight"),
        score.alias("score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_anomaly"),
    )


def source_column_profile(sources: Sources) -> DataFrame:
    """Per source table, database and column: row, NULL, distinct and blank counts, longest text, extremes.

    Distinct values are counted exactly, in two aggregations, so that no task holds a column's values.
    """
    return reduce(DataFrame.unionAll, [_profile_table(table, sources.table(table)) for table in SOURCE_TABLES])


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    fields = [f for f in df.schema.fields if f.name != "source_db"]
    none = lambda kind: F.lit(None).cast(kind)

    def value(f) -> Column:
        """The value as text, equal exactly where values are equal."""
        if f.dataType == T.BinaryType():
            return F.sha2(F.col(f.name), 256)
        return (F.col(f.name) + F.lit(0).cast(f.dataType) if f.dataType == T.FloatType() else F.col(f.name)).cast("string")

    def figures(f) -> Column:
        text, binary = f.dataType == T.StringType(), f.dataType == T.BinaryType()
        column = F.col(f.name)
        return F.struct(
            F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            (F.count_if(F.trim(column) == "") if text else none("long")).alias("blank_count"),
            (F.max(F.char_length(column)) if text else none("int")).alias("max_length"),
            (none("string") if binary else F.min(column).cast("string")).alias("min_value"),
            (none("string") if binary else F.max(column).cast("string")).alias("max_value"))

    plain = df.groupBy("source_db").agg(F.array(*map(figures, fields)).alias("_all")).select(
        "source_db", F.inline("_all"))
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), value(f).alias("_value")) for f in fields])
    distinct = df.select("source_db", F.inline(pairs)).where(F.col("_value").isNotNull()).distinct().groupBy(
        "source_db", "column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return plain.join(distinct, ["source_db", "column_name"], "left").select(
        F.lit(table).alias("table_name"), "source_db", "column_name", "row_count", "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "blank_count", "max_length",
        "min_value", "max_value")
