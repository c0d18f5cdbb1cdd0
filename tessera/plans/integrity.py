"""Validation and staged-load jobs over the dealer tables, plus link cardinality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.constraints import cardinality_report, fk_flag, fk_violations, null_violations, pk_violations, unique_violations, validate
from tessera.operators.snapshots import current_sales
from tessera.session import fresh_dir
from tessera.sources.conform import conform
from tessera.sources.loading import REASON, mark, publish_checked
from tessera.sources.readers import read_table, read_tables
from tessera.sources.sinks import write_split
from tessera.sources.specs import DEALER_TABLES, SPECS


def sales_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Raw sales-feed key values breaking the declared key (dealer, buyer, model)."""
    return pk_violations(read_table(spark, base, "ventas"), ["cifc", "dni", "codcoche"])


SALES_KEY_VIOLATIONS_SQL = """
SELECT cifc, dni, codcoche, count(*) AS num_rows FROM ventas GROUP BY cifc, dni, codcoche
HAVING count(*) > 1 OR cifc IS NULL OR dni IS NULL OR codcoche IS NULL
"""


def model_trim_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """(model name, trim) pairs held by more than one car; all-null pairs exempt."""
    return unique_violations(read_table(spark, base, "coches"), ["nombrech", "modelo"])


MODEL_TRIM_DUPLICATES_SQL = """
SELECT nombrech, modelo, count(*) AS num_rows FROM coches WHERE nombrech IS NOT NULL OR modelo IS NOT NULL
GROUP BY nombrech, modelo HAVING count(*) > 1
"""


def sales_missing_values(spark: SparkSession, base: str) -> DataFrame:
    """One row per raw sale and required column (dealer, buyer, model) that is null."""
    v = read_table(spark, base, "ventas")
    return null_violations(v, ["cifc", "dni", "codcoche"], ["venta_id", "registrado"])


SALES_MISSING_VALUES_SQL = """
SELECT venta_id, registrado, 'cifc' AS column_name FROM ventas WHERE cifc IS NULL
UNION ALL SELECT venta_id, registrado, 'dni' FROM ventas WHERE dni IS NULL
UNION ALL SELECT venta_id, registrado, 'codcoche' FROM ventas WHERE codcoche IS NULL
"""


def sales_unknown_model(spark: SparkSession, base: str) -> DataFrame:
    """Raw sales naming a car model that does not exist; null models exempt."""
    v = read_table(spark, base, "ventas")
    return fk_violations(v, ["codcoche"], read_table(spark, base, "coches"), ["codcoche"]).select(
        "venta_id", "registrado", "codcoche"
    )


SALES_UNKNOWN_MODEL_SQL = """
SELECT venta_id, registrado, codcoche FROM ventas v
WHERE codcoche IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coches c WHERE c.codcoche = v.codcoche)
"""


def conform_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Fit raw buyer rows to the declared buyer schema and mark misfits.

    Rules in column order: required id, then declared lengths (characters,
    as stored).  Accepted rows are written as the conformed table and
    rejected rows, with their reason, beside them.  Returns every row with
    ``reject_reason`` (null when accepted).
    """
    spec = SPECS["clientes"]
    marked = conform(read_table(spark, base, "clientes"), spec)
    return write_split(marked, F.col(REASON).isNull(), fresh_dir(spark, "clientes_conformed"))


CONFORM_BUYERS_SQL = """
SELECT dni, nombre, apellido, ciudad,
  CASE WHEN dni IS NULL THEN 'dni_null' WHEN length(dni) > 9 THEN 'dni_length'
       WHEN length(nombre) > 40 THEN 'nombre_length' WHEN length(apellido) > 40 THEN 'apellido_length'
       WHEN length(ciudad) > 25 THEN 'ciudad_length' END AS reject_reason
FROM clientes
"""


def _key_null(cols: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def load_dealer_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load the six dealer tables, quarantine rows breaking declared keys, publish the rest.

    The sales feed is first merged to current sales.  A row is quarantined
    with the first failing rule: a null key column (``key_null``), then each
    foreign key without a parent (``fk_<column>``), parents taken as read.
    Each table is marked and written once, clean and rejected rows apart, to
    the folder ``out`` (a new one by default); the per-table counts are
    written last, complete the set and are returned.
    """
    raw = read_tables(spark, base, DEALER_TABLES)
    raw["ventas"] = current_sales(raw["ventas"])
    keys = {
        "marcas": ["cifm"], "coches": ["codcoche"], "concesionarios": ["cifc"], "clientes": ["dni"],
        "distribucion": ["cifc", "codcoche"], "ventas": ["venta_id", "cifc", "dni", "codcoche"],
    }
    fks = {
        "coches": [("cifm", "marcas", "cifm")],
        "distribucion": [("cifc", "concesionarios", "cifc"), ("codcoche", "coches", "codcoche")],
        "ventas": [("cifc", "concesionarios", "cifc"), ("dni", "clientes", "dni"), ("codcoche", "coches", "codcoche")],
    }
    marked = {}
    for t in DEALER_TABLES:
        df = raw[t]
        rules = [("key_null", _key_null(keys[t]))]
        for col, parent, pcol in fks.get(t, []):
            df = fk_flag(df, [col], raw[parent], [pcol], f"_fk_{col}")
            rules.append((f"fk_{col}", F.col(f"_fk_{col}")))
        marked[t] = mark(df, SPECS[t].columns, rules)
    return publish_checked(spark, marked, out or fresh_dir(spark, "dealer_load"))


LOAD_DEALER_TABLES_SQL = """
WITH cur AS (
  SELECT venta_id, cifc, upper(trim(dni)) AS dni, codcoche FROM ventas
  QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY registrado DESC) = 1
),
bad AS (
  SELECT 'marcas' AS t, count(*) FILTER (WHERE cifm IS NULL) AS q, count(*) AS n FROM marcas
  UNION ALL SELECT 'coches', count(*) FILTER (WHERE codcoche IS NULL OR (cifm IS NOT NULL AND cifm NOT IN (SELECT cifm FROM marcas WHERE cifm IS NOT NULL))), count(*) FROM coches
  UNION ALL SELECT 'concesionarios', count(*) FILTER (WHERE cifc IS NULL), count(*) FROM concesionarios
  UNION ALL SELECT 'clientes', count(*) FILTER (WHERE dni IS NULL), count(*) FROM clientes
  UNION ALL SELECT 'distribucion', count(*) FILTER (WHERE cifc IS NULL OR codcoche IS NULL
      OR cifc NOT IN (SELECT cifc FROM concesionarios WHERE cifc IS NOT NULL)
      OR codcoche NOT IN (SELECT codcoche FROM coches WHERE codcoche IS NOT NULL)), count(*) FROM distribucion
  UNION ALL SELECT 'ventas', count(*) FILTER (WHERE venta_id IS NULL OR cifc IS NULL OR dni IS NULL OR codcoche IS NULL
      OR cifc NOT IN (SELECT cifc FROM concesionarios WHERE cifc IS NOT NULL)
      OR dni NOT IN (SELECT dni FROM clientes WHERE dni IS NOT NULL)
      OR codcoche NOT IN (SELECT codcoche FROM coches WHERE codcoche IS NOT NULL)), count(*) FROM cur
)
SELECT t AS table_name, n AS rows_in, n - q AS rows_published, q AS rows_quarantined FROM bad
"""


def validate_dealer_schema(spark: SparkSession, base: str) -> DataFrame:
    """Count the violations of every named constraint of the dealer schema.

    Raw tables, values as stored: ``pk_<table>``, ``fk_<table>_<column>`` and
    ``ck_<table>_<column>`` (negative stock or price).  The report is written
    to a new folder and returned as read back.
    """
    frames = read_tables(spark, base, DEALER_TABLES)
    report = validate(frames, SPECS, list(DEALER_TABLES))
    out = fresh_dir(spark, "dealer_validation")
    report.write.parquet(out)
    return spark.read.parquet(out)


VALIDATE_DEALER_SCHEMA_SQL = """
WITH pk AS (
  SELECT 'pk_marcas' AS c, 'marcas' AS t, coalesce(sum(n), 0) AS v FROM (SELECT count(*) n FROM marcas GROUP BY cifm HAVING count(*) > 1 OR cifm IS NULL)
  UNION ALL SELECT 'pk_coches', 'coches', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM coches GROUP BY codcoche HAVING count(*) > 1 OR codcoche IS NULL)
  UNION ALL SELECT 'pk_concesionarios', 'concesionarios', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM concesionarios GROUP BY cifc HAVING count(*) > 1 OR cifc IS NULL)
  UNION ALL SELECT 'pk_clientes', 'clientes', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM clientes GROUP BY dni HAVING count(*) > 1 OR dni IS NULL)
  UNION ALL SELECT 'pk_distribucion', 'distribucion', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM distribucion GROUP BY cifc, codcoche HAVING count(*) > 1 OR cifc IS NULL OR codcoche IS NULL)
  UNION ALL SELECT 'pk_ventas', 'ventas', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM ventas GROUP BY cifc, dni, codcoche HAVING count(*) > 1 OR cifc IS NULL OR dni IS NULL OR codcoche IS NULL)
), fk AS (
  SELECT 'fk_coches_cifm' AS c, 'coches' AS t, count(*) AS v FROM coches x WHERE cifm IS NOT NULL AND NOT EXISTS (SELECT 1 FROM marcas p WHERE p.cifm = x.cifm)
  UNION ALL SELECT 'fk_distribucion_cifc', 'distribucion', count(*) FROM distribucion x WHERE cifc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM concesionarios p WHERE p.cifc = x.cifc)
  UNION ALL SELECT 'fk_distribucion_codcoche', 'distribucion', count(*) FROM distribucion x WHERE codcoche IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coches p WHERE p.codcoche = x.codcoche)
  UNION ALL SELECT 'fk_ventas_cifc', 'ventas', count(*) FROM ventas x WHERE cifc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM concesionarios p WHERE p.cifc = x.cifc)
  UNION ALL SELECT 'fk_ventas_codcoche', 'ventas', count(*) FROM ventas x WHERE codcoche IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coches p WHERE p.codcoche = x.codcoche)
  UNION ALL SELECT 'fk_ventas_dni', 'ventas', count(*) FROM ventas x WHERE dni IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clientes p WHERE p.dni = x.dni)
), ck AS (
  SELECT 'ck_distribucion_cantidad' AS c, 'distribucion' AS t, count(*) AS v FROM distribucion WHERE cantidad < 0
  UNION ALL SELECT 'ck_ventas_importe', 'ventas', count(*) FROM ventas WHERE importe < 0
)
SELECT c AS constraint_name, t AS table_name, CAST(v AS BIGINT) AS violations FROM (SELECT * FROM pk UNION ALL SELECT * FROM fk UNION ALL SELECT * FROM ck)
"""


def link_cardinalities(spark: SparkSession, base: str) -> DataFrame:
    """Whether each named link behaves as 1:1, 1:N, N:1 or N:N, measured on the data."""
    links = [
        ("dealer_buyer", "ventas", "cifc", "dni"),
        ("make_model", "coches", "cifm", "codcoche"),
        ("station_network", "red_distribucion", "enombre", "numred"),
        ("manager_report", "employees", "manager_id", "employee_id"),
    ]
    return cardinality_report([(name, read_table(spark, base, t), left, right) for name, t, left, right in links])


def _cardinality_sql(name: str, t: str, left: str, right: str) -> str:
    return f"""SELECT '{name}' AS link_name,
  (SELECT coalesce(max(n), 0) FROM (SELECT count(DISTINCT {right}) n FROM {t} WHERE {left} IS NOT NULL AND {right} IS NOT NULL GROUP BY {left})) AS max_right_per_left,
  (SELECT coalesce(max(n), 0) FROM (SELECT count(DISTINCT {left}) n FROM {t} WHERE {left} IS NOT NULL AND {right} IS NOT NULL GROUP BY {right})) AS max_left_per_right"""


LINK_CARDINALITIES_SQL = "SELECT link_name, max_right_per_left, max_left_per_right, CASE WHEN max_right_per_left <= 1 AND max_left_per_right <= 1 THEN '1:1' WHEN max_left_per_right <= 1 THEN '1:N' WHEN max_right_per_left <= 1 THEN 'N:1' ELSE 'N:N' END AS cardinality FROM (" + " UNION ALL ".join(
    _cardinality_sql(*link) for link in [
        ("dealer_buyer", "ventas", "cifc", "dni"),
        ("make_model", "coches", "cifm", "codcoche"),
        ("station_network", "red_distribucion", "enombre", "numred"),
        ("manager_report", "employees", "manager_id", "employee_id"),
    ]) + ")"
