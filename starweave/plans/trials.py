"""What the fact would lose or gain if a rule that allows or repairs rows rejected them.

All trials run in one pass.  Every row carries a number whose bit ``n`` tells whether the
row takes part when rule ``n`` rejects; bit 0 stands for the rules as they are.  A line is
in a trial's fact if the bit is set on the line, its staged order, its customer, its
product and its supplier, so the fact of every trial is a bitwise AND along the joins of
the fact load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.functions.money import SUM_TYPE, line_total
from starweave.functions.text import code_key
from starweave.operators.actions import accepted_orders, accepted_products
from starweave.operators.keys import source_rank_sql
from starweave.operators.rules import evaluate_rules, flag
from starweave.plans.facts import attach_product_lookup, product_lookup, rule_flags_for_lines
from starweave.sources.scratch import splittable
from starweave.sources.tables import Sources

#: The rules whose findings do not reject rows today.
TRIALS = (3, 4, 5, 9, 10, 11, 12)
ORDER_TRIALS = (9, 10, 11)
EVERY = sum(1 << n for n in (0, *TRIALS))


def _unless_flagged(*rules: int) -> Column:
    """All trials but those of the rules that flag the row."""
    masks = [F.when(F.col(flag(n)), F.lit(EVERY & ~(1 << n))).otherwise(F.lit(EVERY)) for n in rules]
    return reduce(Column.bitwiseAND, masks)


def _staged_orders(flagged_orders: DataFrame, flagged_customers: DataFrame) -> DataFrame:
    """Per (source_db, OrderID) the trials in which that copy is staged and its customer known."""
    rank = f"struct({source_rank_sql()} AS _rank, row_id)"
    winner = lambda n, test: F.expr(f"min_by(struct(source_db, CustomerID), {rank}) FILTER (WHERE {test})").alias(f"w{n}")
    first = accepted_orders(flagged_orders).groupBy("OrderID").agg(
        winner(0, "true"), *[winner(n, f"NOT {flag(n)}") for n in ORDER_TRIALS])
    bits = {0: EVERY & ~sum(1 << n for n in ORDER_TRIALS)} | {n: 1 << n for n in ORDER_TRIALS}
    won_in = lambda w: reduce(Column.bitwiseOR, [
        F.when(w.eqNullSafe(F.col(f"w{n}")), F.lit(b)).otherwise(F.lit(0)) for n, b in bits.items()])
    copies = first.select("OrderID", F.explode(F.transform(
        F.array_distinct(F.array_compact(F.array(*[f"w{n}" for n in bits]))),
        lambda w: F.struct(w["source_db"].alias("source_db"), code_key(w["CustomerID"]).alias("code"), won_in(w).alias("won")))).alias("w"))
    customers = flagged_customers.groupBy(code_key("CustomerID").alias("code")).agg(
        F.bit_or(_unless_flagged(4, 5)).alias("known"))
    return copies.select("OrderID", "w.*").join(splittable(customers), "code").groupBy("source_db", "OrderID").agg(
        F.bit_or(F.col("won").bitwiseAND(F.col("known"))).alias("staged"))


def _surviving_lines(flagged_lines: DataFrame) -> DataFrame:
    """Lines with the trials they survive in ``survives``: their own rejects and their order's cascade."""
    own = F.col(flag(2)) | F.col(flag(7))
    bad = flagged_lines.where(own | F.col(flag(3))).groupBy("source_db", "OrderID").agg(F.max(own).alias("_bad"))
    return flagged_lines.join(splittable(bad), ["source_db", "OrderID"], "left").withColumn(
        "survives", F.when(own | (F.col("_bad") & ~F.col(flag(3))), F.lit(0))
        .when(F.col("_bad").isNotNull(), F.lit(EVERY & ~(1 << 3))).otherwise(F.lit(EVERY)))


def rule_rejection_trial(sources: Sources) -> DataFrame:
    """One row per rule of ``TRIALS``: ``rule_no``, ``findings``, ``lines_lost``, ``lines_gained``, ``revenue_change``.

    Findings stay as they are; only the rule's action changes.  Rows it rejects make way
    for an accepted copy from another source.  Nothing is written.
    """
    flagged = evaluate_rules(sources)
    products = accepted_products(flagged.products).groupBy("ProductID").agg(F.bit_or(_unless_flagged(12)).alias("ProductKey"))
    suppliers = flagged.suppliers.groupBy("SupplierID").agg(F.bit_or(_unless_flagged(4, 5)).alias("SupplierKey"))
    lookup = splittable(product_lookup(sources.products, products, suppliers))
    lines = _surviving_lines(rule_flags_for_lines(attach_product_lookup(sources.lines, lookup)))
    orders = _staged_orders(flagged.orders, flagged.customers)
    loaded = reduce(Column.bitwiseAND, map(F.col, ("survives", "staged", "ProductKey", "SupplierKey")))
    facts = lines.join(orders, ["source_db", "OrderID"]).select(
        loaded.alias("loaded"), line_total("Quantity", "UnitPrice", "Discount").alias("value"))
    has = lambda n: F.col("loaded").bitwiseAND(F.lit(1 << n)) != 0
    change = lambda n: F.sum(F.when(has(n) & ~has(0), F.col("value")).when(has(0) & ~has(n), -F.col("value")))
    trial = lambda n: F.struct(
        F.lit(n).alias("rule_no"), F.count_if(has(0) & ~has(n)).alias("lines_lost"),
        F.count_if(has(n) & ~has(0)).alias("lines_gained"),
        F.coalesce(change(n), F.lit(0)).cast(SUM_TYPE).alias("revenue_change"))
    trials = facts.agg(F.array(*map(trial, TRIALS)).alias("trials")).select(F.explode("trials").alias("t")).select("t.*")
    found = flagged.findings().groupBy("rule_no").agg(F.count(F.lit(1)).alias("findings"))
    return trials.join(found, "rule_no", "left").select(
        "rule_no", F.coalesce("findings", F.lit(0)).alias("findings"), "lines_lost", "lines_gained", "revenue_change")
