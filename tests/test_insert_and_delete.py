"""Inserts and deletes that respect other tables, on rows made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from tessera.plans.staff_changes import delete_unless_referenced
from tessera.plans.travel import insert_lines, purchase_details
from tessera.session import fresh_dir
from tests.compare import spark_rows

ONE = Decimal(1)
PURCHASE = "linea long, aceptada boolean, dni string, codagencia long, codoferta long, importedefinitivo decimal(12,3), descuentos array<struct<coddescuento long, porcentaje decimal(12,3)>>"


def test_every_reason_and_a_second_insert(spark):
    books = spark.createDataFrame([(1, True, "A", 1, 1, None, None), (2, True, "gone", 9, 9, None, None)], PURCHASE)
    batch = spark.createDataFrame([
        (10, False, "A", 1, 2, None, None), (11, False, None, 1, 1, None, None), (12, False, "A", None, 1, None, None),
        (13, False, "B", 1, 1, None, None), (14, False, "B", 1, 1, None, None), (15, False, "A", 1, 1, None, None),
        (16, False, "X", 1, 1, None, None), (17, False, "A", 2, 2, None, None), (18, False, "X", 2, 2, None, None), (19, False, "B", 2, 1, None, [])], PURCHASE)
    buyers = spark.createDataFrame([("A",), ("B",), ("B",)], "dni string")
    offers = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "codagencia long, codoferta long")
    out = fresh_dir(spark, "insert")
    got = {r.linea: (r.accepted, r.reason) for r in insert_lines(books, batch, buyers, offers, out).collect()}
    reasons = {10: None, 11: "key_null", 12: "key_null", 13: "key_repeated", 14: "key_repeated", 15: "key_present", 16: "fk_dni", 17: "fk_offer", 18: "fk_dni", 19: None}
    assert got == {i: (why is None, why) for i, why in reasons.items()}
    after = spark.read.parquet(f"{out}/books")
    assert sorted((r.linea, r.aceptada) for r in after.collect()) == [(1, True), (2, True), (10, True), (19, True)]
    again = fresh_dir(spark, "insert")
    assert insert_lines(after, batch, buyers, offers, again).where("accepted").count() == 0
    assert spark_rows(spark.read.parquet(f"{again}/books").select("linea", "dni")) == spark_rows(after.select("linea", "dni"))


def test_details_keep_one_row_per_discount(spark):
    purchases = spark.createDataFrame([
        (1, True, "A", 1, 1, None, [(5, None), (5, None), (None, ONE), None]), (2, True, "A", 1, 1, ONE, []), (3, True, "A", 1, 1, ONE, None),
        (4, True, "A", 1, 2, ONE, [(6, ONE)]), (5, True, "X", 1, 1, ONE, [(6, ONE)]), (6, True, "A", 7, 7, ONE, [(6, ONE)])], PURCHASE)
    offers = spark.createDataFrame([(1, 1, 3, None, "agency", None), (1, 2, None, "w", "agency", "x")],
                                   "codagencia long, codoferta long, codmayorista long, nombremayorista string, nombreagencia string, destino string")
    buyers = spark.createDataFrame([("A", None)], "dni string, nombre string")
    assert [tuple(r) for r in purchase_details(purchases, offers, buyers).collect()] == [(1, "A", 1, 1, 5, None, "agency", None, None, None, None)] * 2


def test_deletes_wait_for_references(spark):
    employees = spark.createDataFrame([
        (1, None), (2, 1), (3, 3), (4, 3), (5, 5), (6, None), (7, None), (8, 2)], "employee_id long, manager_id long")
    departments = spark.createDataFrame([(10, 6), (11, 6), (12, None), (13, 99)], "department_id long, manager_id long")
    gone = spark.createDataFrame([(i,) for i in (2, 8, 3, 5, 6, 7, 7, 99)], "employee_id long")
    out = fresh_dir(spark, "delete")
    got = {tuple(r) for r in delete_unless_referenced(employees, departments, gone, out).collect()}
    # 8 goes, yet still keeps 2; 5 is only their own manager; 3 has a report besides themselves.
    assert got == {(2, False, 1, 0), (8, True, 0, 0), (3, False, 1, 0), (5, True, 0, 0), (6, False, 0, 2), (7, True, 0, 0)}
    assert sorted(r.employee_id for r in spark.read.parquet(f"{out}/employees").collect()) == [1, 2, 3, 4, 6]
