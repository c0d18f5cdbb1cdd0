"""Validation jobs catch planted violations and pass clean rows; loads publish together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.constraints import (
    cardinality,
    cardinality_report,
    check_violations,
    fk_violations,
    null_violations,
    pk_violations,
    repeated_flag,
    unique_violations,
    validate,
)
from tessera.sources.conform import conform
from tessera.plans.staff_changes import reload_staff_tables
from tessera.sources.loading import mark, publish_checked, read_published, read_quarantined, stage
from tessera.sources.specs import CLIENTES, SPECS, Check, ForeignKey, L, TableSpec, nullable_schema


def test_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, None), (None, None)], "k int, u string")
    pk = {(r.k, r.num_rows) for r in pk_violations(df, ["k"]).collect()}
    assert pk == {(1, 2), (None, 3)}
    uq = {(r.u, r.num_rows) for r in unique_violations(df, ["u"]).collect()}
    assert uq == {("a", 2)}               # the two all-null keys are exempt
    flagged = {(r.k, r.u, r.rep) for r in repeated_flag(df, ["k"], "rep").collect()}
    assert (1, "a", True) in flagged and (2, "b", False) in flagged and (None, "c", False) in flagged


def test_row_rules(spark):
    df = spark.createDataFrame([(1, None, 5), (2, "x", -1), (3, None, None)], "id int, s string, q int")
    nulls = sorted((r.id, r.column_name) for r in null_violations(df, ["s", "q"], ["id"]).collect())
    assert nulls == [(1, "s"), (3, "q"), (3, "s")]
    assert [r.id for r in check_violations(df, "q >= 0").collect()] == [2]   # a null passes


def test_foreign_keys_and_cardinality(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,)], "pk int")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 3)], "id int, fk int")
    assert sorted(r.id for r in fk_violations(child, ["fk"], parent, ["pk"]).collect()) == [11, 13]
    links = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)], "l string, r int")
    row = cardinality(links, "l", "r").first()
    assert (row.max_right_per_left, row.max_left_per_right, row.cardinality) == (2, 1, "1:N")
    row = cardinality(links.where("l = 'b'"), "l", "r").first()
    assert row.cardinality == "1:1"


def test_validate_counts_every_constraint(spark):
    parent_spec = TableSpec("p", nullable_schema(("pk", L)), key=("pk",))
    child_spec = TableSpec("c", nullable_schema(("id", L), ("fk", L), ("v", L)), key=("id",),
                           checks=(Check("v", "v >= 0"),), foreign_keys=(ForeignKey(("fk",), "p", ("pk",)),))
    frames = {
        "p": spark.createDataFrame([(1,), (1,), (2,)], parent_spec.schema),
        "c": spark.createDataFrame([(1, 1, 0), (2, 9, -1), (3, None, None)], child_spec.schema),
    }
    report = {r.constraint_name: r.violations for r in validate(frames, {"p": parent_spec, "c": child_spec}, ["p", "c"]).collect()}
    assert report == {"pk_p": 2, "pk_c": 0, "fk_c_fk": 1, "ck_c_v": 1}


def test_conform_marks_first_failing_rule(spark):
    # Made-up buyer rows; lengths count characters, spaces included.
    rows = [("12345678Z", "Ana", "Pérez", "Sañoda"), (None, "x" * 50, None, None), ("1234567890", "Ana", None, None),
            ("1", "n" * 41, "a" * 41, "c" * 26), ("2", None, None, " " + "c" * 24)]
    df = spark.createDataFrame(rows, CLIENTES.schema)
    by_dni = {r.dni: r.reject_reason for r in conform(df, CLIENTES).collect()}
    assert by_dni == {"12345678Z": None, None: "dni_null", "1234567890": "dni_length", "1": "nombre_length", "2": None}


def test_published_and_rejected_rows_are_found_in_the_named_folder(spark, tmp_path):
    out = str(tmp_path / "load")
    df = spark.createDataFrame([("A1", "Audi", "Bonn"), (None, "b", None), ("B2", None, None)], SPECS["marcas"].schema)
    marked = {
        "marcas": mark(df, df.columns, [("key_null", F.col("cifm").isNull()), ("name_null", F.col("nombrem").isNull())]),
        "jobs": mark(spark.createDataFrame([], SPECS["jobs"].schema), SPECS["jobs"].columns, []),
    }
    summary = {tuple(r) for r in publish_checked(spark, marked, out).collect()}
    assert summary == {("marcas", 3, 1, 2), ("jobs", 0, 0, 0)}
    assert [tuple(r) for r in read_published(spark, out, "marcas").collect()] == [("A1", "Audi", "Bonn")]
    assert {r.reject_reason for r in read_quarantined(spark, out, "marcas").collect()} == {"key_null", "name_null"}
    assert read_published(spark, out, "jobs").count() == 0
    with pytest.raises(ValueError):
        publish_checked(spark, marked, str(tmp_path / "strict"), fail_on_reject=True)


def test_staged_copies_do_not_follow_their_source(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(3).write.parquet(source)
    staged = stage({"t": spark.read.parquet(source)}, str(tmp_path / "run"))["t"]
    spark.range(5).write.mode("append").parquet(source)
    assert staged.count() == 3


def test_staff_reload_checks_cyclic_keys(spark, tmp_path):
    """Made-up staff: employee 2 has an unknown manager, department 20 an unknown head."""
    rows = {
        "jobs": [{"job_id": "J"}],
        "departments": [{"department_id": 10, "manager_id": 1}, {"department_id": 20, "manager_id": 9}],
        "employees": [{"employee_id": 1, "job_id": "J", "department_id": 10}, {"employee_id": 2, "job_id": "J", "manager_id": 8}],
    }
    for name, values in rows.items():
        schema = SPECS[name].schema
        spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    out = str(tmp_path / "out")
    assert {tuple(r) for r in reload_staff_tables(spark, str(tmp_path), out).collect()} == {
        ("jobs", 1, 1, 0), ("departments", 2, 1, 1), ("employees", 2, 1, 1)}
    assert [r.employee_id for r in read_published(spark, out, "employees").collect()] == [1]
    assert [r.department_id for r in read_quarantined(spark, out, "departments").collect()] == [20]


def test_cardinality_report_matches_single_links(spark):
    a = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "l string, r int")
    b = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "x long, y long")
    empty = spark.createDataFrame([], "p long, q long")
    report = {r.link_name: tuple(r)[1:] for r in cardinality_report([("a", a, "l", "r"), ("b", b, "x", "y"), ("e", empty, "p", "q")]).collect()}
    for name, df, left, right in [("a", a, "l", "r"), ("b", b, "x", "y"), ("e", empty, "p", "q")]:
        single = cardinality(df, left, right).first()
        assert report[name] == tuple(single)
    assert report["b"][2] == "N:1" and report["e"] == (0, 0, "1:1")
