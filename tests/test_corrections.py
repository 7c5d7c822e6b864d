"""Merged corrections equal a full load of the corrected sources."""

from pyspark.sql import functions as F

from starweave.plans.corrections import corrected, merge_corrections, regained_lines, saved_corrections
from starweave.plans.publish import load_warehouse
from starweave.sources.tables import read_sources


def test_merged_corrections_equal_a_load_of_corrected_sources(spark, tiny_dir, tmp_path):
    """Made up for the test: rejected quantities become 7, rejected prices 2.5."""
    sources, root = read_sources(spark, tiny_dir), str(tmp_path / "merged")
    row = lambda table, column, value: ["source_db", F.lit(table).alias("table_name"), "row_id",
                                        F.lit(column).alias("column_name"), F.lit(value).alias("new_value")]
    corrections = sources.lines.where("Quantity IS NULL OR Quantity <= 0").select(*row("order_details", "Quantity", "7")).unionAll(
        sources.products.where("UnitPrice IS NULL OR UnitPrice < 0").select(*row("products", "UnitPrice", "2.5")))
    before = load_warehouse(spark, sources, root)
    after = merge_corrections(spark, sources, corrections, root)
    whole = load_warehouse(spark, corrected(sources, saved_corrections(spark, root)), str(tmp_path / "whole"))
    lines = lambda t: sorted(map(tuple, t["fact_orders"].drop("ProductKey", "CustomerKey", "SupplierKey").collect()), key=repr)
    assert lines(after) == lines(whole)
    found = regained_lines(before, after).collect()
    assert len(found) == after["fact_orders"].count() - before["fact_orders"].count() > 0
    assert {r.reason for r in found} >= {"line_rejected", "order_cascade"}
    assert all(r.Quantity == 7 for r in found if r.reason == "line_rejected")
    keys = lambda t: {r.CustomerID: r.CustomerKey for r in t["dim_customers"].collect()}
    assert keys(before) == keys(after)
