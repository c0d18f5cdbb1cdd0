"""Written reports come out in position order, headers followed by their details."""

from __future__ import annotations

import glob
import os

from tessera.plans import sales, stock
from tessera.session import fresh_dir


def lines_in_file_order(folder: str) -> list[str]:
    path = folder.removeprefix("file:")
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(line.rstrip("\n") for line in f)
    return out


def test_stock_report_lines_follow_positions(spark, base):
    out = fresh_dir(spark, "report_test")
    numbered = stock.dealer_stock_report(spark, base, out=out)
    expected = [r.line for r in numbered.orderBy("position").collect()]
    assert lines_in_file_order(out) == expected
    positions = sorted(r.position for r in numbered.collect())
    assert positions == list(range(1, len(positions) + 1))
    cifcs = [r.cifc for r in numbered.orderBy("position").collect()]
    assert cifcs == sorted(cifcs) and len(set(cifcs)) == len(cifcs)


def test_master_detail_written_flat_in_report_order(spark, base):
    out = fresh_dir(spark, "master_detail_test")
    result = sales.dealer_sales_report(spark, base, out=out).orderBy("position").collect()
    lines = lines_in_file_order(out)
    expected = []
    for r in result:
        expected.append(f"{r.cifc} / {r.nombrec or ''} / {r.num_sales} / {'' if r.total_importe is None else r.total_importe}")
        expected.extend(f"   / {d.codcoche} / {d.nombrech or ''} / {d.modelo or ''}" for d in r.details)
        assert [d.codcoche for d in r.details] == sorted((d.codcoche for d in r.details), reverse=True)
    assert lines == expected
