"""Lookups and merges that move only the rows they have to give what the plain ones give."""

from starweave.operators.keys import first_by_source, first_of_few_repeats
from starweave.operators.rules import order_header_flags, unknown_customers
from starweave.plans import merge
from starweave.plans.as_written import merge_offers, staging_as_written
from starweave.plans.facts import FACT_COLUMNS
from starweave.plans.warehouse import flag_sources_from_log
from starweave.sources.tables import SOURCE_ORDER, read_findings_log, read_sources, source_schema


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_repeated_keys_are_grouped(spark):
    rows = spark.createDataFrame(
        [("oe_west", "a", 1, "w"), ("oe_east", "b", 1, "e"), ("oe_west", "c", 2, "alone"), ("oe_east", "d", 3, "second"),
         ("oe_east", "c", 3, "first"), ("oe_west", "f", None, "x"), ("oe_east", "g", None, "y"), ("oe_east", "h", 4, "twice"),
         ("oe_east", "h", 4, "twice")], "source_db string, row_id string, k long, v string")
    got = first_of_few_repeats(rows, "k")
    text = lambda df: sorted(map(str, df.select("k", "source_db", "row_id", "v").collect()))
    assert text(got) == text(first_by_source(rows, ["k"]))
    assert plan(got).count("Aggregate") == 1  # rows with a key of their own pass beside it


def test_unknown_customers_give_the_flags_of_a_full_lookup(spark, tiny_dir):
    """Orders without a customer, with one of the other database and with one that nobody has are made up for the test."""
    s = read_sources(spark, tiny_dir)
    made = lambda rows, table: spark.createDataFrame(
        [(f"r{i}", *r) for i, r in enumerate(rows)], "row_id string, source_db string, CustomerID string").join(
        spark.createDataFrame([], source_schema(table)).drop("source_db", "CustomerID"), "row_id", "left")
    orders = made([("oe_east", "ABCDE"), ("oe_east", "abcde "), ("oe_west", "ABCDE"), ("oe_west", None), ("oe_west", "NOONE")],
                  "src_orders")
    customers = made([("oe_east", "ABCDE"), ("oe_west", "OTHER")], "src_customers")
    unknown = unknown_customers(orders, customers)
    assert sorted(map(tuple, unknown.collect())) == [("oe_west", "ABCDE"), ("oe_west", "NOONE")]
    flags = [sorted(map(tuple, order_header_flags(orders, customers, s.shippers, u).select("row_id", "bad_customer").collect()))
             for u in (None, unknown)]
    assert flags[0] == flags[1]
    assert [r[1] for r in flags[1]] == [False, False, True, True, True]


def test_original_staging_groups_orders_once(spark, tiny_dir):
    sources = read_sources(spark, tiny_dir)
    log = read_findings_log(spark, tiny_dir)
    flagged = flag_sources_from_log(sources, log)
    assert plan(flagged.orders).count("Relation") == 2  # the orders and the log: no rule is evaluated
    staged = staging_as_written(flagged.orders)
    assert plan(staged).count("Relation") == 2


def test_original_merge_looks_up_only_keys_with_several_rows(spark):
    """Offers made up for the test: one key from both sources, one twice from one source, one alone."""
    row = lambda db, i, product, order: {"source_db": db, "line_row_id": i, "ProductKey": product, "OrderID": order}
    rows = spark.createDataFrame(
        [row("oe_east", "a", 1, 10), row("oe_west", "b", 1, 20), row("oe_west", "c", 2, 30), row("oe_west", "d", 2, 31),
         row("oe_west", "e", 3, 40)], "source_db string, line_row_id string, ProductKey long, OrderID long")
    for name in set(FACT_COLUMNS) - set(rows.columns):
        rows = rows.selectExpr("*", f"1L AS {name}")
    fact, conflicts = merge_offers(rows)
    assert sorted(map(tuple, fact.select("line_row_id", "OrderID").collect())) == [("a", 20), ("c", 30), ("d", 31), ("e", 40)]
    assert [r["ProductKey"] for r in conflicts.collect()] == [2]
    assert "Aggregate" not in plan(fact)


def test_a_merge_makes_the_fact_from_the_lines_it_wrote(spark, tiny_dir, scratch, monkeypatch):
    seen, fact_rows = [], merge.fact_rows
    monkeypatch.setattr(merge, "fact_rows", lambda lines: seen.append(plan(lines)) or fact_rows(lines))
    sources = read_sources(spark, tiny_dir)
    for source_db in reversed(SOURCE_ORDER):
        merge.bring_in(spark, sources, source_db, f"{scratch}/few_repeats_merge")
    assert len(seen) == 1 and "Join" not in seen[0]
