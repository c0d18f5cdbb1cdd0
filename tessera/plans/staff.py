"""Jobs over jobs, departments and employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import round_half_up
from tessera.functions.text import concat_keeping_literals
from tessera.operators.aggregates import children_per_parent, groups_at_extreme
from tessera.operators.changes import add_column, delete, update
from tessera.operators.graphs import lines_to_top
from tessera.operators.joins import natural_join, with_parent
from tessera.operators.quantifiers import compare_all, compare_any, not_in
from tessera.operators.ranking import rank_at_most
from tessera.plans.common import table
from tessera.session import fresh_dir
from tessera.sources.readers import publish_table
from tessera.sources.sinks import write_snapshot
from tessera.sources.specs import SPECS

SALARY = "decimal(8,2)"


def raise_sales_reps(spark: SparkSession, base: str, job: str = "VEN_REP", factor: str = "1.15", commission: str = "0.10") -> DataFrame:
    """Next employee snapshot: ``job`` gets salary * ``factor`` (half up to cents)
    and commission ``commission``; both assignments read the old row."""
    emp = table(spark, base, "employees")
    sets = {
        "salary": round_half_up(F.col("salary") * F.lit(factor).cast("decimal(3,2)"), 2, SALARY),
        "commission_pct": F.lit(commission).cast("decimal(2,2)"),
    }
    nxt = update(emp, sets, F.col("job_id") == job)
    return write_snapshot(nxt, "employees").select("employee_id", "job_id", "salary", "commission_pct")


RAISE_SALES_REPS_SQL = """
SELECT employee_id, job_id,
  CAST(CASE WHEN job_id = 'VEN_REP' THEN round(salary * 1.15, 2) ELSE salary END AS DECIMAL(8,2)) AS salary,
  CAST(CASE WHEN job_id = 'VEN_REP' THEN 0.10 ELSE commission_pct END AS DECIMAL(2,2)) AS commission_pct
FROM employees
"""


def drop_high_commission(spark: SparkSession, base: str, limit: str = "0.30") -> DataFrame:
    """Next employee snapshot without rows whose commission exceeds ``limit``.

    Rows with an unknown commission stay.
    """
    emp = table(spark, base, "employees")
    nxt = delete(emp, F.col("commission_pct") > F.lit(limit).cast("decimal(2,2)"))
    return write_snapshot(nxt, "employees").select("employee_id", "commission_pct")


DROP_HIGH_COMMISSION_SQL = "SELECT employee_id, commission_pct FROM employees WHERE NOT coalesce(commission_pct > 0.30, false)"


def departments_with_counter(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Departments with a new ``num_employees`` column defaulting to 0.

    The table is written to the folder ``out``, by default a new one, together
    with its declared schema, in which the column is recorded: every later read
    of the table from there has it.
    """
    dept, spec = add_column(table(spark, base, "departments"), SPECS["departments"], "num_employees", T.LongType(), 0)
    return publish_table(dept, spec, out or fresh_dir(spark, "staff"))


DEPARTMENTS_WITH_COUNTER_SQL = "SELECT *, CAST(0 AS BIGINT) AS num_employees FROM departments"


def well_paid(spark: SparkSession, base: str, floor: int = 60000) -> DataFrame:
    """Employees paid at least ``floor`` a year."""
    emp = table(spark, base, "employees")
    return emp.where(F.col("salary") >= floor).select("employee_id", "salary")


WELL_PAID_SQL = "SELECT employee_id, salary FROM employees WHERE salary >= 60000"


def reps_or_commissioned_below(spark: SparkSession, base: str) -> DataFrame:
    """``(job is a sales rep OR commission >= 0.20) AND NOT salary > 50000``, three-valued."""
    emp = table(spark, base, "employees")
    cond = ((F.col("job_id") == "VEN_REP") | (F.col("commission_pct") >= F.lit("0.20").cast("decimal(2,2)"))) & ~(
        F.col("salary") > 50000
    )
    return emp.where(cond).select("employee_id", "job_id", "commission_pct", "salary")


REPS_OR_COMMISSIONED_BELOW_SQL = """
SELECT employee_id, job_id, commission_pct, salary FROM employees
WHERE (job_id = 'VEN_REP' OR commission_pct >= 0.20) AND NOT (salary > 50000)
"""


def managed_without_commission(spark: SparkSession, base: str) -> DataFrame:
    """Employees with no commission but with a manager id."""
    emp = table(spark, base, "employees")
    return emp.where(F.col("commission_pct").isNull() & F.col("manager_id").isNotNull()).select("employee_id", "manager_id")


MANAGED_WITHOUT_COMMISSION_SQL = "SELECT employee_id, manager_id FROM employees WHERE commission_pct IS NULL AND manager_id IS NOT NULL"


def paid_above_manager(spark: SparkSession, base: str) -> DataFrame:
    """Employees paid more than their own manager, with ``gap`` = manager minus employee."""
    emp = table(spark, base, "employees").select("employee_id", "manager_id", "salary")
    both = with_parent(emp, "employee_id", "manager_id", ["salary"], prefix="manager_")
    return both.where(F.col("salary") > F.col("manager_salary")).select(
        "employee_id", "manager_id", "salary", "manager_salary",
        (F.col("manager_salary") - F.col("salary")).cast("decimal(9,2)").alias("gap"),
    )


PAID_ABOVE_MANAGER_SQL = """
SELECT e.employee_id, e.manager_id, e.salary, m.salary AS manager_salary, CAST(m.salary - e.salary AS DECIMAL(9,2)) AS gap
FROM employees e JOIN employees m ON m.employee_id = e.manager_id WHERE e.salary > m.salary
"""


def reporting_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's direct manager by name, the top of the line of managers and the levels up to it.

    Whoever has no manager in the table is their own top.  In a circle of
    managers, and below one, there is no top.
    """
    emp = table(spark, base, "employees").select("employee_id", "last_name", "manager_id")
    names = emp.select(F.col("employee_id").alias("manager_id"), F.col("last_name").alias("manager_name"))
    tops = lines_to_top(emp, "employee_id", "manager_id")
    return emp.join(names, "manager_id", "left").join(tops, "employee_id").select(
        "employee_id", "manager_name", F.col("top").alias("top_id"), "levels")


REPORTING_LINES_SQL = """
WITH RECURSIVE up AS (
  SELECT employee_id, employee_id AS at, 0 AS levels FROM employees
  UNION ALL
  SELECT u.employee_id, m.employee_id, u.levels + 1 FROM up u JOIN employees e ON e.employee_id = u.at JOIN employees m ON m.employee_id = e.manager_id
  WHERE u.levels < 1000
),
tops AS (SELECT u.employee_id, u.at AS top_id, u.levels FROM up u JOIN employees e ON e.employee_id = u.at
         WHERE e.manager_id IS NULL OR e.manager_id NOT IN (SELECT employee_id FROM employees))
SELECT e.employee_id, m.last_name AS manager_name, t.top_id, t.levels
FROM employees e LEFT JOIN employees m ON m.employee_id = e.manager_id LEFT JOIN tops t ON t.employee_id = e.employee_id
"""


def jobs_by_building(spark: SparkSession, base: str) -> DataFrame:
    """Every job paired with every building that houses a department.

    A cartesian product by definition; Spark broadcasts the job catalogue when
    its files are small.
    """
    buildings = table(spark, base, "departments").select("building").where(F.col("building").isNotNull()).distinct()
    jobs = table(spark, base, "jobs").select("job_id")
    return jobs.crossJoin(buildings).select("job_id", "building")


JOBS_BY_BUILDING_SQL = "SELECT j.job_id, b.building FROM jobs j, (SELECT DISTINCT building FROM departments WHERE building IS NOT NULL) b"


def departments_natural_employees(spark: SparkSession, base: str) -> DataFrame:
    """Natural join of departments and employees: on department *and* manager id.

    Both shared names take part, so a pair matches only when the employee is
    in the department and reports to that department's manager.
    """
    dept = table(spark, base, "departments").select("department_id", "manager_id", "department_name")
    emp = table(spark, base, "employees").select("employee_id", "manager_id", "department_id")
    return natural_join(dept, emp).select("department_id", "manager_id", "department_name", "employee_id")


DEPARTMENTS_NATURAL_EMPLOYEES_SQL = """
SELECT department_id, manager_id, d.department_name, e.employee_id
FROM departments d NATURAL JOIN (SELECT employee_id, manager_id, department_id FROM employees) e
"""


def _band_breaches(emp: DataFrame, jobs: DataFrame) -> DataFrame:
    j = jobs.select("job_id", "min_salary", "max_salary")
    out = emp.join(j, "job_id").where((F.col("salary") < F.col("min_salary")) | (F.col("salary") > F.col("max_salary")))
    return out.select("employee_id", "job_id", "salary", "min_salary", "max_salary")


def salaries_outside_band(spark: SparkSession, base: str) -> DataFrame:
    """Employees paid outside their job's pay band (bounds inclusive)."""
    return _band_breaches(table(spark, base, "employees"), table(spark, base, "jobs"))


SALARIES_OUTSIDE_BAND_SQL = """
SELECT employee_id, e.job_id, salary, min_salary, max_salary FROM employees e JOIN jobs j ON j.job_id = e.job_id
WHERE salary < min_salary OR salary > max_salary
"""


def band_breaches_after_raise(spark: SparkSession, base: str, jobs_raised: tuple[str, ...] = ("CON_AUX", "CON_TEC"), factor: str = "1.15") -> DataFrame:
    """Raise ``jobs_raised`` by ``factor``, then list pay outside the job's band.

    The raise is a snapshot update (all other rows unchanged); the check runs
    on the new snapshot.
    """
    emp = table(spark, base, "employees")
    raised = update(
        emp, {"salary": round_half_up(F.col("salary") * F.lit(factor).cast("decimal(3,2)"), 2, SALARY)},
        F.col("job_id").isin(*jobs_raised),
    )
    return _band_breaches(raised, table(spark, base, "jobs"))


BAND_BREACHES_AFTER_RAISE_SQL = """
WITH e AS (SELECT employee_id, job_id,
  CAST(CASE WHEN job_id IN ('CON_AUX', 'CON_TEC') THEN round(salary * 1.15, 2) ELSE salary END AS DECIMAL(8,2)) AS salary FROM employees)
SELECT employee_id, e.job_id, salary, min_salary, max_salary FROM e JOIN jobs j ON j.job_id = e.job_id
WHERE salary < min_salary OR salary > max_salary
"""


def departments_not_in_job(spark: SparkSession, base: str, job: str = "VEN_REP") -> DataFrame:
    """Departments ``NOT IN`` the departments of ``job``'s employees, SQL null rules."""
    dept = table(spark, base, "departments")
    members = table(spark, base, "employees").where(F.col("job_id") == job)
    return not_in(dept, "department_id", members, "department_id").select("department_id", "department_name")


DEPARTMENTS_NOT_IN_JOB_SQL = """
SELECT department_id, department_name FROM departments
WHERE department_id NOT IN (SELECT department_id FROM employees WHERE job_id = 'VEN_REP')
"""


def _department_default(spark: SparkSession, base: str, department):
    """The given department, or by default the benchmark department: among
    departments whose every employee has a salary, the one with the lowest
    top salary (lowest id among ties)."""
    if department is not None:
        return F.lit(department).cast("bigint")
    emp = table(spark, base, "employees").where(F.col("department_id").isNotNull())
    per = emp.groupBy("department_id").agg(
        F.max("salary").alias("hi"), F.count(F.lit(1)).alias("n"), F.count("salary").alias("nv")
    )
    return per.where(F.col("n") == F.col("nv")).agg(F.min(F.struct("hi", "department_id"))["department_id"]).scalar()


BENCHMARK_DEPARTMENT_SQL = """(SELECT department_id FROM employees WHERE department_id IS NOT NULL GROUP BY department_id
  HAVING count(*) = count(salary) ORDER BY max(salary), department_id LIMIT 1)"""


def paid_above_all_in_department(spark: SparkSession, base: str, department: int | None = None) -> DataFrame:
    """Employees paid more than every employee of ``department`` (``> ALL``).

    ``department`` defaults to the benchmark department (see above).
    """
    emp = table(spark, base, "employees")
    dep = _department_default(spark, base, department)
    return compare_all(emp, "salary", ">", emp.where(F.col("department_id") == dep), "salary").select("employee_id", "salary")


PAID_ABOVE_ALL_IN_DEPARTMENT_SQL = f"""
SELECT employee_id, salary FROM employees
WHERE salary > ALL (SELECT salary FROM employees WHERE department_id = {BENCHMARK_DEPARTMENT_SQL})
"""


def paid_above_any_in_department(spark: SparkSession, base: str, department: int | None = None) -> DataFrame:
    """Employees paid more than at least one employee of ``department`` (``> ANY``)."""
    emp = table(spark, base, "employees")
    dep = _department_default(spark, base, department)
    return compare_any(emp, "salary", ">", emp.where(F.col("department_id") == dep), "salary").select("employee_id", "salary")


PAID_ABOVE_ANY_IN_DEPARTMENT_SQL = f"""
SELECT employee_id, salary FROM employees
WHERE salary > ANY (SELECT salary FROM employees WHERE department_id = {BENCHMARK_DEPARTMENT_SQL})
"""


def commission_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of commission: rows, values, sum, mean, minimum, maximum."""
    c = F.col("commission_pct")
    return table(spark, base, "employees").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(c).alias("n_values"),
        F.sum(c).cast("decimal(12,2)").alias("total"), (F.sum(c).cast("double") / F.count(c)).alias("mean_value"),
        F.min(c).alias("lowest"), F.max(c).alias("highest"),
    )


COMMISSION_SUMMARY_SQL = """
SELECT count(*) AS n_rows, count(commission_pct) AS n_values, CAST(sum(commission_pct) AS DECIMAL(12,2)) AS total,
       CAST(sum(commission_pct) AS DOUBLE) / count(commission_pct) AS mean_value,
       min(commission_pct) AS lowest, max(commission_pct) AS highest
FROM employees
"""


def departments_at_headcount_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Every department with the most employees and every one with the fewest."""
    emp = table(spark, base, "employees").where(F.col("department_id").isNotNull())
    counts = emp.groupBy("department_id").agg(F.count(F.lit(1)).alias("num_employees"))
    return groups_at_extreme(counts, "num_employees")


DEPARTMENTS_AT_HEADCOUNT_EXTREMES_SQL = """
WITH c AS (SELECT department_id, count(*) AS num_employees FROM employees WHERE department_id IS NOT NULL GROUP BY department_id)
SELECT department_id, num_employees, 'most' AS extreme FROM c WHERE num_employees >= ALL (SELECT num_employees FROM c)
UNION ALL
SELECT department_id, num_employees, 'fewest' FROM c WHERE num_employees <= ALL (SELECT num_employees FROM c)
"""


def direct_reports(spark: SparkSession, base: str) -> DataFrame:
    """Number of direct reports of each employee who has any."""
    emp = table(spark, base, "employees")
    return children_per_parent(emp, "employee_id", "manager_id", "num_reports")


DIRECT_REPORTS_SQL = """
SELECT e.manager_id, count(*) AS num_reports FROM employees e
WHERE e.manager_id IN (SELECT employee_id FROM employees) GROUP BY e.manager_id
"""


def top_salaries_with_ties(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Employees with the ``k`` highest salaries, everyone tied with the k-th kept."""
    emp = table(spark, base, "employees").select("employee_id", "salary")
    return rank_at_most(emp, "salary", k).select("employee_id", "salary", "rank")


TOP_SALARIES_WITH_TIES_SQL = """
SELECT employee_id, salary, rk AS rank FROM (
  SELECT employee_id, salary, CAST(rank() OVER (ORDER BY salary DESC) AS BIGINT) AS rk FROM employees WHERE salary IS NOT NULL
) WHERE rk <= 3
"""


def monthly_pay(spark: SparkSession, base: str, payments: int = 14) -> DataFrame:
    """Monthly pay: yearly salary / ``payments``, exact, rounded half up to cents."""
    emp = table(spark, base, "employees")
    monthly = round_half_up(F.col("salary") / F.lit(payments).cast("decimal(2,0)"), 2, SALARY)
    return emp.select("employee_id", monthly.alias("monthly"))


MONTHLY_PAY_SQL = "SELECT employee_id, CAST(round(salary / 14, 2) AS DECIMAL(8,2)) AS monthly FROM employees"


def commission_or_zero(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's commission, 0.00 when missing."""
    emp = table(spark, base, "employees")
    return emp.select("employee_id", F.coalesce("commission_pct", F.lit(0).cast("decimal(2,2)")).alias("commission"))


COMMISSION_OR_ZERO_SQL = "SELECT employee_id, CAST(coalesce(commission_pct, 0) AS DECIMAL(2,2)) AS commission FROM employees"


def employee_labels(spark: SparkSession, base: str) -> DataFrame:
    """Printable ``first last (JOB)`` label; a null value is skipped, literals stay."""
    emp = table(spark, base, "employees")
    label = concat_keeping_literals("first_name", F.lit(" "), "last_name", F.lit(" ("), "job_id", F.lit(")"))
    return emp.select("employee_id", label.alias("label"))


EMPLOYEE_LABELS_SQL = """
SELECT employee_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') || ' (' || coalesce(job_id, '') || ')' AS label
FROM employees
"""


def text_versus_number(spark: SparkSession, base: str, threshold: int = 30000) -> DataFrame:
    """Text and numeric comparison of the same pay floor, side by side."""
    jobs = table(spark, base, "jobs")
    text = F.col("min_salary").cast("string")
    return jobs.select(
        "job_id", text.alias("min_text"), (text > F.lit(str(threshold))).alias("text_greater"),
        (F.col("min_salary") > threshold).alias("number_greater"),
    )


TEXT_VERSUS_NUMBER_SQL = """
SELECT job_id, CAST(min_salary AS VARCHAR) AS min_text, CAST(min_salary AS VARCHAR) > '30000' AS text_greater,
       min_salary > 30000 AS number_greater FROM jobs
"""


def small_departments(spark: SparkSession, base: str, below: int = 3) -> DataFrame:
    """Departments with fewer than ``below`` employees, empty departments included."""
    counts = table(spark, base, "employees").where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("num_employees"))
    dept = table(spark, base, "departments").select("department_id", "department_name")
    out = dept.join(counts, "department_id", "left").select(
        "department_id", "department_name", F.coalesce("num_employees", F.lit(0)).cast("bigint").alias("num_employees"))
    return out.where(F.col("num_employees") < below)


SMALL_DEPARTMENTS_SQL = """
SELECT d.department_id, d.department_name, count(e.employee_id) AS num_employees
FROM departments d LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name HAVING count(e.employee_id) < 3
"""
