"""Declared reads refuse files that drifted; joins reduce their right side before the shuffle."""

from __future__ import annotations

import pytest

from tessera.plans import sales, staff
from tessera.sources.readers import read_table


def test_missing_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("A1", "SEAT")], "cifm string, nombrem string").write.parquet(str(tmp_path / "marcas.parquet"))
    with pytest.raises(ValueError, match="ciudadm"):
        read_table(spark, str(tmp_path), "marcas")


@pytest.mark.parametrize("job", [sales.dealers_without_sales, sales.buyers_with_sale_above, sales.models_sold_in_city])
def test_existence_joins_meet_distinct_keys(spark, base, job):
    plan = job(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.split("\n")
    join = next(i for i, x in enumerate(lines) if "Join Left" in x)
    assert any("Aggregate" in x for x in lines[join:])


def test_an_added_column_stays_declared(spark, base, tmp_path):
    out = str(tmp_path / "staff")
    staff.departments_with_counter(spark, base, out)
    later = read_table(spark.newSession(), out, "departments")
    assert later.columns[-1] == "num_employees" and later.where("num_employees <> 0 OR num_employees IS NULL").count() == 0
    assert "num_employees" not in read_table(spark, base, "departments").columns
