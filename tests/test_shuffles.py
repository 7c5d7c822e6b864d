"""Loads and reports shuffle lines only where they must, and come out the same."""

import datetime as dt
import re

import pytest

from starweave.operators.rules import evaluate_rules, unknown_products
from starweave.plans import reports
from starweave.plans.warehouse import build_warehouse
from starweave.sources.tables import read_sources, source_schema


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def warehouse(spark, tiny_dir):
    return build_warehouse(spark, read_sources(spark, tiny_dir))


def test_unknown_products_give_the_flags_of_a_full_lookup(spark, tiny_dir):
    """Lines without a product, with one of the other database and with one that nobody has are made up for the test."""
    s = read_sources(spark, tiny_dir)
    row = lambda i, db, product: (f"r{i}", db, i, product, None, 1, 0.0)
    s = s.replace(
        lines=spark.createDataFrame([row(1, "oe_east", 1), row(2, "oe_east", 2), row(3, "oe_west", 2), row(4, "oe_west", None),
                                     row(5, "oe_west", 9)], source_schema("src_order_details")),
        products=s.products.limit(0).unionByName(spark.createDataFrame(
            [("p1", "oe_east", 1), ("p2", "oe_west", 2)], "row_id string, source_db string, ProductID long"), allowMissingColumns=True))
    unknown = unknown_products(s.lines, s.products)
    assert sorted(map(tuple, unknown.collect())) == [("oe_east", 2), ("oe_west", 9)]
    flags = [sorted(map(tuple, e.lines.select("row_id", "r2", "r3", "r7").collect())) for e in (
        evaluate_rules(s), evaluate_rules(s, unknown))]
    assert flags[0] == flags[1]
    assert [r[3] for r in flags[1]] == [False, True, False, True, True]


def test_the_fact_looks_up_products_of_lines_once(warehouse):
    """The order cascade needs no product keys, only the few products that are unknown."""
    assert len(re.findall(r"ProductID#\d+L = _p_id#", plan(warehouse.fact_orders))) == 1


def test_lines_are_summed_per_product_and_year_at_once(warehouse):
    top = plan(reports.top_products_by_revenue(warehouse))
    assert re.search(r"Aggregate \[Year#\d+, ProductKey#\d+L?\]", top)
    assert not re.search(r"Aggregate \[ProductKey#\d+L?, OrderDateKey#\d+", top)


def test_lines_are_summed_per_order_before_they_are_dated(spark, tiny_dir, warehouse):
    daily = plan(reports.daily_revenue_late_cutoff(warehouse, read_sources(spark, tiny_dir).orders))
    assert re.search(r"Aggregate \[source_db#\d+, OrderID#\d+L\], .*sum\(", daily)
