"""Jobs that apply the employee change feed: snapshots, counters, admission, reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.changes import count_references
from tessera.operators.constraints import fk_flag, repeated_flag
from tessera.operators.intervals import validity_periods
from tessera.operators.rules import Lookup, Rule, admit, apply_count_deltas, count_children, count_deltas, with_lookups
from tessera.operators.snapshots import apply_change_feed
from tessera.plans.common import table
from tessera.session import fresh_dir
from tessera.sources.loading import mark, publish_checked, stage
from tessera.sources.readers import read_tables
from tessera.sources.sinks import write_parquet, write_snapshot, write_split
from tessera.sources.specs import EMPLOYEE_FIELDS, SPECS, STAFF_TABLES

FIELDS = EMPLOYEE_FIELDS
SALARY_CAP = 70000
ADMISSION_ERROR = -20001


def employee_state(spark: SparkSession, base: str) -> DataFrame:
    """Final state of every known employee after the change feed (see ``apply_change_feed``)."""
    return apply_change_feed(table(spark, base, "employees"), table(spark, base, "employee_changes"), "employee_id", FIELDS)


def current_employees(spark: SparkSession, base: str) -> DataFrame:
    """Apply the change feed to the extract and publish the live employees.

    Repeated change rows collapse in the aggregation; the highest change id
    per employee decides; deletes remove; changes to unknown employees are
    ignored.  The written snapshot has every column of the extract, null for
    employees hired since where the feed does not carry it.  Returns
    ``employee_id, job_id, salary, department_id, last_change_id`` of it.
    """
    extract = table(spark, base, "employees")
    others = [c for c in extract.columns if c not in ("employee_id", *FIELDS)]
    kept = extract.groupBy("employee_id").agg(F.max(F.struct(*others)).alias("kept"))
    live = employee_state(spark, base).where("live").join(kept, "employee_id", "left")
    whole = live.select("employee_id", *FIELDS, *[F.col("kept")[c].alias(c) for c in others], "last_change_id")
    return write_snapshot(whole.select(*extract.columns, "last_change_id"), "employees_current").select(
        "employee_id", *FIELDS, "last_change_id")


# Final employee state in SQL, as WITH-clause entries ending in ``final``.
EMPLOYEE_STATE_SQL = """ch AS (SELECT DISTINCT change_id, op, employee_id, after.job_id AS job_id,
                  after.salary AS salary, after.department_id AS department_id FROM employee_changes),
known AS (SELECT employee_id FROM employees UNION SELECT employee_id FROM ch WHERE op = 'I'),
last AS (SELECT * FROM ch WHERE employee_id IN (SELECT employee_id FROM known)
         QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1),
final AS (
  SELECT employee_id, job_id, salary, department_id, CAST(NULL AS BIGINT) AS last_change_id FROM employees
  WHERE employee_id NOT IN (SELECT employee_id FROM last)
  UNION ALL SELECT employee_id, job_id, salary, department_id, change_id FROM last WHERE op <> 'D'
)"""

CURRENT_EMPLOYEES_SQL = f"WITH {EMPLOYEE_STATE_SQL} SELECT * FROM final"


def department_counters(spark: SparkSession, base: str) -> DataFrame:
    """Each department's employee count kept right through the change feed.

    Starts from a recount of the extract, then adds the net moves: every
    changed employee is -1 for its extract department and +1 for its final
    one (an insert has no old side, a delete no new side).  Deltas commute,
    so the result equals a recount of the final state in any change order.
    The whole departments table with the counter column is written as the next
    snapshot; its id, name and counter are returned.
    """
    emp = table(spark, base, "employees")
    state = employee_state(spark, base).where(F.col("last_change_id").isNotNull())
    transitions = state.select(
        F.when(F.col("in_base"), F.col("base_department_id")).alias("old"),
        F.when(F.col("live"), F.col("department_id")).alias("new"),
    )
    deltas = count_deltas(transitions, "old", "new", "department_id")
    start = count_children(emp, "department_id", "num_employees")
    counted = apply_count_deltas(table(spark, base, "departments"), start, deltas, "department_id", "num_employees")
    return write_snapshot(counted, "departments_counted").select("department_id", "department_name", "num_employees")


DEPARTMENT_COUNTERS_SQL = f"""WITH {EMPLOYEE_STATE_SQL}
SELECT d.department_id, d.department_name, count(f.employee_id) AS num_employees
FROM departments d LEFT JOIN final f ON f.department_id = d.department_id
GROUP BY d.department_id, d.department_name
"""


def admit_employee_changes(spark: SparkSession, base: str) -> DataFrame:
    """Judge incoming inserts and updates against cross-table rules.

    A change is accepted only when its new department exists, its new job
    exists and its new salary is below the cap; an unknown value rejects.
    Rejects carry error code -20001 and the first failing rule.  Accepted and
    rejected changes are written side by side; the judged rows are returned.
    """
    ch = table(spark, base, "employee_changes").where(F.col("op").isin("I", "U")).dropDuplicates(["change_id"])
    rows = with_lookups(ch, [
        Lookup("_dept_ok", F.col("after.department_id"), table(spark, base, "departments"), "department_id"),
        Lookup("_job_ok", F.col("after.job_id"), table(spark, base, "jobs"), "job_id"),
    ])
    judged = admit(rows, [
        Rule("no_department", F.col("_dept_ok")),
        Rule("no_job", F.col("_job_ok")),
        Rule("salary_cap", F.col("after.salary") < SALARY_CAP),
    ], ADMISSION_ERROR)
    cols = ["change_id", "employee_id", "accepted", "error_code", "reason"]
    return write_split(judged.drop("_dept_ok", "_job_ok"), F.col("accepted"), fresh_dir(spark, "employee_admission")).select(*cols)


ADMIT_EMPLOYEE_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT change_id, employee_id, after.job_id AS job_id, after.salary AS salary,
                   after.department_id AS department_id FROM employee_changes WHERE op IN ('I', 'U')),
j AS (SELECT ch.*,
  CASE WHEN department_id IS NULL OR department_id NOT IN (SELECT department_id FROM departments) THEN 'no_department'
       WHEN job_id IS NULL OR job_id NOT IN (SELECT job_id FROM jobs) THEN 'no_job'
       WHEN salary IS NULL OR NOT (salary < 70000) THEN 'salary_cap' END AS reason FROM ch)
SELECT change_id, employee_id, reason IS NULL AS accepted,
       CAST(CASE WHEN reason IS NOT NULL THEN -20001 END AS INTEGER) AS error_code, reason FROM j
"""


def reload_staff_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace jobs, departments and employees as one set.

    All three are copied to the run folder ``out`` (a new one by default)
    first; then each copied row gets the first failing rule: null key,
    repeated key, then each foreign key without a parent among the copies.  The cyclic keys between departments and employees are
    therefore checked only after all tables are staged, and need no load
    order.  Clean rows are published together; the rest are quarantined.
    """
    out = out or fresh_dir(spark, "staff_reload")
    raw = stage(read_tables(spark, base, STAFF_TABLES), out)
    marked = {}
    for t in STAFF_TABLES:
        key = SPECS[t].key[0]
        df = repeated_flag(raw[t], [key], "_repeated")
        rules = [("key_null", F.col(key).isNull()), ("key_repeated", F.col("_repeated"))]
        # Declared foreign keys, in declaration order (the cycle runs through departments.manager_id).
        for fk in SPECS[t].foreign_keys:
            df = fk_flag(df, list(fk.columns), raw[fk.parent], list(fk.parent_columns), f"_fk_{fk.name}")
            rules.append((f"fk_{fk.name}", F.col(f"_fk_{fk.name}")))
        marked[t] = mark(df, SPECS[t].columns, rules)
    return publish_checked(spark, marked, out)


RELOAD_STAFF_TABLES_SQL = """
WITH jr AS (SELECT job_id FROM jobs WHERE job_id IS NOT NULL GROUP BY job_id HAVING count(*) > 1),
dr AS (SELECT department_id FROM departments WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1),
er AS (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1),
q AS (
  SELECT 'jobs' AS t, count(*) AS n, count(*) FILTER (WHERE job_id IS NULL OR job_id IN (SELECT job_id FROM jr)) AS bad FROM jobs
  UNION ALL SELECT 'departments', count(*), count(*) FILTER (WHERE department_id IS NULL OR department_id IN (SELECT department_id FROM dr)
      OR (manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))) FROM departments
  UNION ALL SELECT 'employees', count(*), count(*) FILTER (WHERE employee_id IS NULL OR employee_id IN (SELECT employee_id FROM er)
      OR (job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL))
      OR (manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
      OR (department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL))) FROM employees
)
SELECT t AS table_name, n AS rows_in, n - bad AS rows_published, bad AS rows_quarantined FROM q
"""


def employees_as_of_change(spark: SparkSession, base: str, change_id: int | None = None) -> DataFrame:
    """The live employee rows as they stood after change ``change_id``.

    Only changes up to and including ``change_id`` are applied (the same
    rules as the current snapshot); ``change_id`` defaults to the midpoint of
    the feed's change ids.  Lets a report be rerun against an earlier state.
    """
    changes = table(spark, base, "employee_changes")
    cutoff = F.lit(change_id).cast("bigint") if change_id is not None else changes.agg(
        F.expr("(min(change_id) + max(change_id)) div 2")).scalar()
    state = apply_change_feed(table(spark, base, "employees"), changes.where(F.col("change_id") <= cutoff),
                              "employee_id", FIELDS)
    return state.where("live").select("employee_id", *FIELDS, "last_change_id")


EMPLOYEES_AS_OF_CHANGE_SQL = """
WITH cutoff AS (SELECT (min(change_id) + max(change_id)) // 2 AS c FROM employee_changes),
ch AS (SELECT DISTINCT change_id, op, employee_id, after.job_id AS job_id, after.salary AS salary,
              after.department_id AS department_id FROM employee_changes WHERE change_id <= (SELECT c FROM cutoff)),
known AS (SELECT employee_id FROM employees UNION SELECT employee_id FROM ch WHERE op = 'I'),
last AS (SELECT * FROM ch WHERE employee_id IN (SELECT employee_id FROM known)
         QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1)
SELECT employee_id, job_id, salary, department_id, CAST(NULL AS BIGINT) AS last_change_id FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM last)
UNION ALL SELECT employee_id, job_id, salary, department_id, change_id FROM last WHERE op <> 'D'
"""


def delete_unless_referenced(employees: DataFrame, departments: DataFrame, gone: DataFrame, out: str) -> DataFrame:
    """Delete the employees listed in ``gone``, unless another employee or a department names them as manager.

    References are counted before any delete, so one from somebody who is to go
    as well blocks too; naming oneself does not.  Writes to the folder ``out``,
    which must not exist: ``deletes``, what became of each, and ``employees``, the
    next table.
    """
    listed = employees.select("employee_id").join(gone.select("employee_id").distinct(), "employee_id", "left_semi").distinct()
    counted = count_references(listed, "employee_id", {
        "reports": employees.where("manager_id <> employee_id").select("manager_id"),
        "departments_managed": departments.where("manager_id IS NOT NULL").select("manager_id"),
    })
    deletes = write_parquet(counted.select(
        "employee_id", F.expr("reports = 0 AND departments_managed = 0").alias("deleted"), "reports", "departments_managed"), f"{out}/deletes")
    write_parquet(employees.join(deletes.where("deleted"), "employee_id", "left_anti").select(*employees.columns), f"{out}/employees")
    return deletes


def delete_departed_employees(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Delete the employees whom the change feed reports as gone; results go to ``out``, by default a new folder."""
    return delete_unless_referenced(table(spark, base, "employees"), table(spark, base, "departments"),
                                    table(spark, base, "employee_changes").where("op = 'D'"), out or fresh_dir(spark, "departed"))


DELETE_DEPARTED_EMPLOYEES_SQL = """
WITH d AS (SELECT employee_id,
    (SELECT count(*) FROM employees r WHERE r.manager_id = e.employee_id AND r.employee_id <> e.employee_id) AS reports,
    (SELECT count(*) FROM departments p WHERE p.manager_id = e.employee_id) AS departments_managed
  FROM employees e WHERE employee_id IN (SELECT employee_id FROM employee_changes WHERE op = 'D'))
SELECT employee_id, reports = 0 AND departments_managed = 0 AS deleted, reports, departments_managed FROM d
"""


def employee_history(spark: SparkSession, base: str) -> DataFrame:
    """The periods in which each employee had a job, salary and department."""
    return validity_periods(table(spark, base, "employees"), table(spark, base, "employee_changes"), "employee_id", FIELDS, "changed_at")


# State changes of each employee in order of time, ending in ``h`` with one row per period, gone ones included.
EMPLOYEE_HISTORY_PARTS_SQL = """ev AS (
  SELECT employee_id, changed_at, change_id, op, after.job_id AS job_id, after.salary AS salary, after.department_id AS department_id FROM employee_changes
  WHERE op IN ('I', 'U', 'D') AND employee_id IN (SELECT employee_id FROM employees UNION SELECT employee_id FROM employee_changes WHERE op = 'I')
  UNION ALL SELECT employee_id, NULL, -1, 'I', job_id, salary, department_id FROM employees
),
deciding AS (SELECT DISTINCT * FROM ev e WHERE NOT EXISTS (
  SELECT 1 FROM ev f WHERE f.employee_id = e.employee_id AND f.change_id > e.change_id AND (f.changed_at IS NULL OR f.changed_at <= e.changed_at))),
s AS (SELECT employee_id, changed_at, CASE WHEN op = 'D' THEN 'gone' ELSE concat_ws('|', 'is', coalesce(job_id, '-'), coalesce(CAST(salary AS VARCHAR), '-'),
        coalesce(CAST(department_id AS VARCHAR), '-')) END AS state, job_id, salary, department_id FROM deciding),
n AS (SELECT *, lag(state) OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST) AS earlier FROM s),
h AS (SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM n WHERE earlier IS NULL OR earlier <> state)"""

EMPLOYEE_HISTORY_SQL = f"""WITH {EMPLOYEE_HISTORY_PARTS_SQL}
SELECT employee_id, changed_at AS valid_from, valid_to, job_id, salary, department_id FROM h WHERE state <> 'gone'
"""


def department_payroll_by_month(spark: SparkSession, base: str, first: str = "2019-01-01", last: str = "2024-12-01") -> DataFrame:
    """Headcount and payroll of every department at the start of each month from ``first`` to ``last``.

    Each period of an employee's history adds to its department at the first
    month that starts within it and takes away at the first one after it; the
    running sum of a department over the months is its state.
    """
    begin, end = F.lit(first).cast("date"), F.lit(last).cast("date")

    def month_from(c: str):
        """The first month that starts at the time ``c`` or later."""
        month = F.trunc(c, "month")
        return F.when(month.cast("timestamp_ntz") == F.col(c), month).otherwise(F.add_months(month, 1))

    periods = employee_history(spark, base).where("department_id IS NOT NULL")
    arrive = F.greatest(F.coalesce(month_from("valid_from"), begin), begin)
    moves = periods.select("department_id", F.explode(F.array(
        F.struct(arrive.alias("month_start"), F.lit(1).alias("people"), F.col("salary").alias("pay")),
        F.struct(F.when(F.col("valid_to").isNotNull(), F.greatest(month_from("valid_to"), begin)).alias("month_start"), F.lit(-1).alias("people"), (-F.col("salary")).alias("pay")),
    )).alias("m")).select("department_id", "m.*").where(F.col("month_start") <= end)
    calendar = table(spark, base, "departments").select("department_id", F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    net = moves.groupBy("department_id", "month_start").agg(F.sum("people").alias("people"), F.sum("pay").alias("pay"))
    so_far = Window.partitionBy("department_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(net, ["department_id", "month_start"], "left").select(
        "department_id", "month_start", F.coalesce(F.sum("people").over(so_far), F.lit(0)).cast("bigint").alias("num_employees"),
        F.coalesce(F.sum("pay").over(so_far), F.lit(0)).cast("decimal(18,2)").alias("payroll"))


DEPARTMENT_PAYROLL_BY_MONTH_SQL = f"""WITH {EMPLOYEE_HISTORY_PARTS_SQL},
m AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start)
SELECT d.department_id, m.month_start, count(h.employee_id) AS num_employees, CAST(coalesce(sum(h.salary), 0) AS DECIMAL(18,2)) AS payroll
FROM departments d CROSS JOIN m LEFT JOIN h ON h.department_id = d.department_id AND h.state <> 'gone'
  AND (h.changed_at IS NULL OR h.changed_at <= m.month_start) AND (h.valid_to IS NULL OR h.valid_to > m.month_start)
GROUP BY d.department_id, m.month_start
"""
