"""The command-line runner resolves a job and writes its result."""

from __future__ import annotations

import pytest

from tessera.__main__ import main, resolve
from tessera.plans import sales, stock
from tessera.session import fresh_dir
from tessera.streaming.snapshots import write_batch
from tests.compare import spark_rows


def test_runner_writes_the_job_result(spark, base):
    assert resolve("stock.dealers_above_average_stock") is stock.dealers_above_average_stock
    out = fresh_dir(spark, "cli_test")
    main(["stock.dealers_above_average_stock", base, out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(stock.dealers_above_average_stock(spark, base))


def test_runner_starts_from_the_snapshot_of_a_stream(spark, base):
    kept, out = fresh_dir(spark, "cli_snapshot"), fresh_dir(spark, "cli_test")
    few = sales.current_sales_snapshot(spark, base).where("venta_id % 3 = 0")
    write_batch(few, kept, 0)
    main(["sales.cheapest_sales", base, out, "--current-sales", kept])
    least = few.agg({"importe": "min"}).first()[0]
    assert {row.importe for row in spark.read.parquet(out).collect()} == {least}


def test_runner_refuses_a_folder_without_snapshots(spark, base):
    with pytest.raises(RuntimeError, match="nothing written"):
        main(["sales.cheapest_sales", base, fresh_dir(spark, "cli_test"), "--current-sales", fresh_dir(spark, "cli_snapshot")])
