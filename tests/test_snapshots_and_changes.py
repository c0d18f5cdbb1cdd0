"""Latest-version merges, change-feed application and snapshot DML on built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.changes import add_column, delete, insert, update, update_matching
from tessera.operators.rules import apply_count_deltas, count_children, count_deltas
from tessera.operators.snapshots import apply_change_feed, current_sales, latest_per_key
from tessera.sources.specs import EMPLOYEE_IMAGE, SPECS

T0 = dt.datetime(2024, 1, 1)


def feed(spark, rows):
    return spark.createDataFrame(rows, SPECS["ventas"].schema)


def sale(vid, minutes, dni=" 1a", price="10.00", colour="rojo"):
    """A made-up sale record delivered ``minutes`` after T0."""
    return (vid, "B1", dni, 7, colour, T0, Decimal(price), T0 + dt.timedelta(minutes=minutes))


def test_current_sales_latest_version_and_idempotent(spark):
    rows = [sale(1, 1), sale(1, 1), sale(1, 5, price="12.00"), sale(2, 3, dni="2b "), sale(3, 2, colour=None)]
    snap = current_sales(feed(spark, rows))
    got = {r.venta_id: (r.dni, str(r.importe)) for r in snap.collect()}
    assert got == {1: ("1A", "12.00"), 2: ("2B", "10.00"), 3: ("1A", "10.00")}
    again = current_sales(snap.unionByName(feed(spark, rows)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snap.collect()))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 6)), max_size=40), st.integers(0, 40))
def test_latest_per_key_merges_in_any_split(spark, rows, cut):
    """merge(A + B) == merge(merge(A) + B): the property incremental upkeep relies on."""
    rows = [(k, v, f"p{k}-{v}") for k, v in rows]       # equal (key, version) rows are identical
    df = spark.createDataFrame(rows, "k int, v int, p string")
    first = spark.createDataFrame(rows[:cut], "k int, v int, p string")
    rest = spark.createDataFrame(rows[cut:], "k int, v int, p string")
    whole = sorted(map(tuple, latest_per_key(df, "k", "v").collect()))
    stepwise = sorted(map(tuple, latest_per_key(latest_per_key(first, "k", "v").unionByName(rest), "k", "v").collect()))
    assert whole == stepwise


def test_latest_per_key_with_one_hot_key(spark):
    rows = [(1 if i % 3 else i, i) for i in range(300)]   # key 1 holds two thirds of the rows
    df = spark.createDataFrame(rows, "k int, ver int")
    got = {r.k: r.ver for r in latest_per_key(df, "k", "ver").collect()}
    want = {}
    for k, v in rows:
        want[k] = max(v, want.get(k, -1))
    assert got == want


def _image(job, salary, dept):
    return None if job is None and salary is None and dept is None else (job, None if salary is None else Decimal(salary), dept)


def test_change_feed_matches_replay(spark):
    # Made-up extract and change feed: unknown ids, repeats and shuffled arrival.
    rnd = random.Random(3)
    base = [(e, f"J{e % 3}", f"{1000 + e}.00", 10 + e % 4) for e in range(1, 21)]
    changes, cid = [], 100
    for _ in range(80):
        cid += rnd.randint(1, 3)
        emp = rnd.randint(1, 30)          # ids above 20 are not in the extract
        op = rnd.choice(["I", "U", "U", "D"])
        after = None if op == "D" else _image(f"J{rnd.randint(0, 3)}", f"{rnd.randint(900, 2000)}.00", rnd.choice([10, 11, 12, None]))
        changes.append((cid, op, emp, None, after, T0))
    changes += changes[:5]                 # repeated deliveries
    rnd.shuffle(changes)                   # arrival order does not matter
    emp_schema = T.StructType([T.StructField("employee_id", T.LongType()), T.StructField("job_id", T.StringType()),
                               T.StructField("salary", T.DecimalType(8, 2)), T.StructField("department_id", T.LongType())])
    base_df = spark.createDataFrame([(e, j, Decimal(s), d) for e, j, s, d in base], emp_schema)
    ch_df = spark.createDataFrame(changes, SPECS["employee_changes"].schema)
    got = {r.employee_id: (r.job_id, r.salary, r.department_id, r.last_change_id)
           for r in apply_change_feed(base_df, ch_df, "employee_id", ["job_id", "salary", "department_id"]).where("live").collect()}
    # Brute force: replay the distinct changes in change_id order.
    known = {e for e, *_ in base} | {c[2] for c in changes if c[1] == "I"}
    state = {e: (j, Decimal(s), d, None) for e, j, s, d in base}
    for c_id, op, emp, _, after, _ in sorted(set(changes), key=lambda c: c[0]):
        if emp not in known:
            continue
        if op == "D":
            state.pop(emp, None)
        else:
            state[emp] = (after[0], after[1], after[2], c_id)
    assert got == state
    # Counters by deltas equal a recount of the final state.
    full = apply_change_feed(base_df, ch_df, "employee_id", ["job_id", "salary", "department_id"])
    moved = full.where(F.col("last_change_id").isNotNull()).select(
        F.when(F.col("in_base"), F.col("base_department_id")).alias("old"),
        F.when(F.col("live"), F.col("department_id")).alias("new"))
    depts = spark.createDataFrame([(d,) for d in (10, 11, 12, 13, 14)], "department_id long")
    by_delta = apply_count_deltas(depts, count_children(base_df, "department_id", "n"),
                                  count_deltas(moved, "old", "new", "department_id"), "department_id", "n")
    recount = {}
    for j, s, d, _ in state.values():
        if d is not None:
            recount[d] = recount.get(d, 0) + 1
    assert {r.department_id: r.n for r in by_delta.collect()} == {d: recount.get(d, 0) for d in (10, 11, 12, 13, 14)}


def test_update_reads_old_row_and_skips_unknown(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, 30, 40), (3, None, 5)], "id int, a int, b int")
    # Swap a and b where a > 15: both assignments must read the old row.
    out = update(df, {"a": F.col("b"), "b": F.col("a")}, F.col("a") > 15)
    assert sorted(map(tuple, out.collect())) == [(1, 10, 20), (2, 40, 30), (3, None, 5)]


def test_update_matching_once_and_delete(spark):
    stock = spark.createDataFrame([("d1", 1, 5), ("d1", 2, None), ("d2", 1, 7)], "cifc string, m int, q int")
    sold = spark.createDataFrame([("d1", 1), ("d1", 1), ("d1", 2), (None, 1)], "cifc string, m int")
    out = update_matching(stock, ["cifc", "m"], sold, {"q": F.col("q") + 10})
    assert sorted(map(tuple, out.collect())) == [("d1", 1, 15), ("d1", 2, None), ("d2", 1, 7)]
    kept = delete(stock, F.col("q") > 6)
    assert sorted(map(tuple, kept.collect())) == [("d1", 1, 5), ("d1", 2, None)]


def test_insert_rejects_present_keys_and_add_column(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    rows = spark.createDataFrame([(2, "B"), (3, "c"), (3, "d"), (4, "e"), (None, "f"), (None, "g")], "k int, v string")
    nxt, rejected = insert(target, rows, ["k"])
    assert sorted(map(tuple, nxt.collect())) == [(1, "a"), (2, "b"), (4, "e")]
    assert sorted((r.v, r.reject_reason) for r in rejected.collect()) == [
        ("B", "key_present"), ("c", "key_repeated"), ("d", "key_repeated"), ("f", "key_null"), ("g", "key_null")]
    dept = spark.createDataFrame([(1,)], "department_id long")
    out, spec = add_column(dept, SPECS["departments"], "num_employees", T.LongType(), 0)
    assert out.first().num_employees == 0 and spec.columns[-1] == "num_employees"
    assert "num_employees" not in SPECS["departments"].columns
    assert EMPLOYEE_IMAGE.fieldNames() == ["job_id", "salary", "department_id"]
