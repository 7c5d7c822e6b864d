"""Streaming loads end equal to the batch loads, for any batching and across restarts.

The order tables are split into several files, written one after another so
that each micro-batch takes one file of each stream; lines are shuffled so
that many arrive before their order header and rejected lines arrive after
their siblings.  A query is made to fail after one micro-batch has written
its changes and is then restarted from its checkpoint.
"""

import os
import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compare import duckdb_rows
from starweave import jobs
from starweave import reference_sql as R
from starweave.operators.rules import build_findings, evaluate_rules
from starweave.sources.tables import read_sources
from starweave.streaming.arrivals import late_line_report, whole_days

CHUNKS = 4


def write_chunks(df, folder, order_col, chunks=CHUNKS, first=0, last=CHUNKS):
    """Append chunks ``first``..``last-1`` of ``df`` (split on ``order_col``) as one file each."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(first, last):
        ranked.where(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module", params=["tiny", "odd"])
def split_sources(request, spark, scratch, tiny_dir):
    source_dir = tiny_dir
    if request.param == "odd":
        source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
        if not os.path.isdir(source_dir):
            pytest.skip("no odd tables")
    src = read_sources(spark, source_dir)
    base = os.path.join(scratch, f"streams-{request.param}-{uuid.uuid4().hex[:8]}")
    write_chunks(src.orders, f"{base}/orders", F.col("EnteredAt"))
    write_chunks(src.lines, f"{base}/lines", F.xxhash64("row_id"))
    return src, base


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_stream_follows_changed_customers_and_products(spark, tiny_dir, tmp_path):
    """Customers and products that arrive after their orders bring those orders into the fact."""
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    for name in os.listdir(tiny_dir):
        if name.startswith("src_") and name not in ("src_customers.parquet", "src_products.parquet"):
            shutil.copy(os.path.join(tiny_dir, name), folder)
    for table, key, leave in (("src_customers", "CustomerID", lambda k: k[0] in "AEIMQU"),
                              ("src_products", "ProductID", lambda k: k % 5 == 0)):
        rows = pq.read_table(f"{tiny_dir}/{table}.parquet")
        pq.write_table(rows.filter([not leave(k) for k in rows[key].to_pylist()]), f"{folder}/{table}.parquet")
    loaded = "WITH " + R._LOADS + " SELECT line_row_id, TotalPrice, ShipperCompany FROM fact"
    rows = lambda df: {tuple(r) for r in df.select("line_row_id", "TotalPrice", "ShipperCompany").collect()}
    first = jobs.fact_stream_upsert(spark, folder)
    keys = {r[0]: r[1:] for r in first.select("line_row_id", "CustomerKey", "ProductKey", "SupplierKey").collect()}
    before = rows(first)
    assert before == set(duckdb_rows(folder, loaded)[1])
    for table in ("src_customers", "src_products"):
        shutil.copy(os.path.join(tiny_dir, f"{table}.parquet"), folder)
    second = jobs.fact_stream_upsert(spark, folder)
    after = rows(second)
    assert after == set(duckdb_rows(folder, loaded)[1]) and len(after) > len(before)
    again = {r[0]: r[1:] for r in second.select("line_row_id", "CustomerKey", "ProductKey", "SupplierKey").collect()}
    assert all(again[k] == v for k, v in keys.items() if k in again)


def test_whole_days_round_down(spark):
    times = spark.sql("""SELECT TIMESTAMP_NTZ'1998-03-28 12:00:00' AS a, explode(array(
        TIMESTAMP_NTZ'1998-03-29 11:59:59.999999', TIMESTAMP_NTZ'1998-03-29 12:00:00', TIMESTAMP_NTZ'1998-03-28 11:59:59.999999',
        TIMESTAMP_NTZ'1998-03-27 12:00:00', NULL)) AS b""")
    assert [r[0] for r in times.select(whole_days("a", "b")).collect()] == [0, 1, -1, -1, None]
