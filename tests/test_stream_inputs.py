"""Streams after a replaced input file, and change logs with many batches."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from starweave import jobs


def test_streamed_staging_follows_a_replaced_file(spark, tiny_dir, tmp_path):
    """A third of the orders is left out at first; then the whole file takes the place of the short one."""
    for name in os.listdir(tiny_dir):
        if name.startswith("src_"):
            shutil.copyfile(os.path.join(tiny_dir, name), os.path.join(tmp_path, name))
    orders = os.path.join(tmp_path, "src_orders.parquet")
    whole = pq.read_table(orders)
    pq.write_table(whole.take([i for i in range(len(whole)) if i % 3]), orders)
    before = jobs.order_stream_staging(spark, str(tmp_path)).count()
    shutil.copyfile(os.path.join(tiny_dir, "src_orders.parquet"), orders)
    after = jobs.order_stream_staging(spark, str(tmp_path))
    expected = jobs.order_staging_load(spark, str(tmp_path))
    assert before < after.count() == expected.count() and after.exceptAll(expected.select(after.columns)).isEmpty()
