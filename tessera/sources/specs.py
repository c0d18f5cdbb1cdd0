"""Declared table schemas and their constraints.

Parquet files carry types but no keys, checks or length limits, so each table
is described once here by a :class:`TableSpec`: an explicit ``StructType``
(reads never infer), the primary key, the required columns, declared text
lengths, row checks and foreign keys.  Validation and loading jobs read these
specs instead of repeating constraint lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """``columns`` of the child must match ``parent_columns`` of ``parent``."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return "_".join(self.columns)


@dataclass(frozen=True)
class Check:
    """A row rule written in Spark SQL; a row breaks it only when it is false."""

    name: str
    predicate: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_column(self, name: str, dtype: T.DataType, required: bool = False) -> "TableSpec":
        """The spec after ``ALTER TABLE ADD name``: the column joins the schema."""
        schema = T.StructType(list(self.schema.fields) + [T.StructField(name, dtype, not required)])
        req = self.required + ((name,) if required else ())
        return replace(self, schema=schema, required=req)


def nullable_schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    """A schema of nullable fields: reads accept missing values; specs say which are required."""
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def dec(p: int, s: int = 0) -> T.DecimalType:
    return T.DecimalType(p, s)


# Car dealers ---------------------------------------------------------------

MARCAS = TableSpec(
    "marcas",
    nullable_schema(("cifm", S), ("nombrem", S), ("ciudadm", S)),
    key=("cifm",),
    required=("cifm",),
)

COCHES = TableSpec(
    "coches",
    nullable_schema(("codcoche", L), ("nombrech", S), ("modelo", S), ("cifm", S)),
    key=("codcoche",),
    required=("codcoche",),
    foreign_keys=(ForeignKey(("cifm",), "marcas", ("cifm",)),),
)

CONCESIONARIOS = TableSpec(
    "concesionarios",
    nullable_schema(("cifc", S), ("nombrec", S), ("ciudadc", S)),
    key=("cifc",),
    required=("cifc",),
)

# Declared buyer lengths: dni 9, nombre 40, apellido 40, ciudad 25 characters.
CLIENTES = TableSpec(
    "clientes",
    nullable_schema(("dni", S), ("nombre", S), ("apellido", S), ("ciudad", S)),
    key=("dni",),
    required=("dni",),
    lengths={"dni": 9, "nombre": 40, "apellido": 40, "ciudad": 25},
)

DISTRIBUCION = TableSpec(
    "distribucion",
    nullable_schema(("cifc", S), ("codcoche", L), ("cantidad", dec(20))),
    key=("cifc", "codcoche"),
    required=("cifc", "codcoche"),
    checks=(Check("cantidad", "cantidad >= 0"),),
    foreign_keys=(
        ForeignKey(("cifc",), "concesionarios", ("cifc",)),
        ForeignKey(("codcoche",), "coches", ("codcoche",)),
    ),
)

# The sales feed: one row per delivery of a sale record.  The declared key of
# a sale is (dealer, buyer, model); venta_id plus registrado identifies a
# delivered version.
VENTAS = TableSpec(
    "ventas",
    nullable_schema(
        ("venta_id", L), ("cifc", S), ("dni", S), ("codcoche", L), ("color", S),
        ("fecha", TS), ("importe", dec(12, 2)), ("registrado", TS),
    ),
    key=("cifc", "dni", "codcoche"),
    required=("cifc", "dni", "codcoche"),
    checks=(Check("importe", "importe >= 0"),),
    foreign_keys=(
        ForeignKey(("cifc",), "concesionarios", ("cifc",)),
        ForeignKey(("codcoche",), "coches", ("codcoche",)),
        ForeignKey(("dni",), "clientes", ("dni",)),
    ),
)

# The price band agreed with each dealer for each year; a null bound sets no limit.
BANDAS_PRECIO = TableSpec(
    "bandas_precio",
    nullable_schema(("cifc", S), ("anio", L), ("precio_min", dec(12, 2)), ("precio_max", dec(12, 2))),
    key=("cifc", "anio"),
    required=("cifc", "anio"),
    foreign_keys=(ForeignKey(("cifc",), "concesionarios", ("cifc",)),),
)

# Staff ----------------------------------------------------------------------

JOBS = TableSpec(
    "jobs",
    nullable_schema(("job_id", S), ("job_title", S), ("min_salary", dec(6)), ("max_salary", dec(6))),
    key=("job_id",),
    required=("job_id",),
)

DEPARTMENTS = TableSpec(
    "departments",
    nullable_schema(("department_id", L), ("department_name", S), ("manager_id", L), ("building", S)),
    key=("department_id",),
    required=("department_id",),
    foreign_keys=(ForeignKey(("manager_id",), "employees", ("employee_id",)),),
)

EMPLOYEES = TableSpec(
    "employees",
    nullable_schema(
        ("employee_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("phone_number", S), ("hire_date", T.DateType()), ("salary", dec(8, 2)),
        ("commission_pct", dec(2, 2)), ("job_id", S), ("manager_id", L), ("department_id", L),
    ),
    key=("employee_id",),
    required=("employee_id",),
    foreign_keys=(
        ForeignKey(("job_id",), "jobs", ("job_id",)),
        ForeignKey(("manager_id",), "employees", ("employee_id",)),
        ForeignKey(("department_id",), "departments", ("department_id",)),
    ),
)

EMPLOYEE_IMAGE = T.StructType([
    T.StructField("job_id", S, True),
    T.StructField("salary", dec(8, 2), True),
    T.StructField("department_id", L, True),
])

# Fields an employee change carries in its before and after images.
EMPLOYEE_FIELDS = EMPLOYEE_IMAGE.fieldNames()

EMPLOYEE_CHANGES = TableSpec(
    "employee_changes",
    nullable_schema(
        ("change_id", L), ("op", S), ("employee_id", L), ("before", EMPLOYEE_IMAGE),
        ("after", EMPLOYEE_IMAGE), ("changed_at", TS),
    ),
    key=("change_id",),
    required=("change_id", "op", "employee_id"),
)

# Power grid -----------------------------------------------------------------

RED_DISTRIBUCION = TableSpec(
    "red_distribucion",
    nullable_schema(("numred", L), ("enombre", S), ("longitudmaxima", dec(10, 2))),
    key=("numred",),
    required=("numred",),
    checks=(Check("longitudmaxima", "longitudmaxima >= 0"),),
)

ENVIA_ENERGIA = TableSpec(
    "envia_energia",
    nullable_schema(("numred_envia", L), ("numred_recibe", L), ("volumen", dec(6))),
    key=("numred_envia", "numred_recibe"),
    required=("numred_envia", "numred_recibe", "volumen"),
    checks=(Check("volumen", "volumen >= 0"),),
    foreign_keys=(
        ForeignKey(("numred_envia",), "red_distribucion", ("numred",)),
        ForeignKey(("numred_recibe",), "red_distribucion", ("numred",)),
    ),
)

# Banking ----------------------------------------------------------------------


def _held(number: str, amount: str) -> T.ArrayType:
    """Accounts or loans of a branch, each with the ids of its holders."""
    return T.ArrayType(nullable_schema((number, L), (amount, dec(12, 3)), ("titulares", T.ArrayType(S))))


SUCURSAL = TableSpec(
    "sucursal",
    nullable_schema(
        ("codsucursal", L), ("nombre_sucursal", S), ("ciudad_sucursal", S), ("activo", dec(12, 3)),
        ("cuentas", _held("num_cuenta", "saldo")), ("prestamos", _held("num_prestamo", "cantidad")),
    ),
    key=("codsucursal",),
    required=("codsucursal",),
)

# Travel -----------------------------------------------------------------------

# Trips as offered by agencies.
ESREALIZADA = TableSpec(
    "esrealizada",
    nullable_schema(
        ("codoferta", L), ("codagencia", L), ("origen", S), ("destino", S), ("nombreagencia", S), ("codmayorista", L),
        ("nombremayorista", S), ("precio", dec(12, 3)), ("plazasdisponibles", dec(12, 3)),
    ),
    key=("codoferta", "codagencia"),
    required=("codoferta", "codagencia"),
)

# Purchases of trips: those on the books (``aceptada``) and a batch still to be inserted.
COMPRA = TableSpec(
    "compra",
    nullable_schema(
        ("linea", L), ("aceptada", T.BooleanType()), ("dni", S), ("codagencia", L), ("codoferta", L), ("pagofraccionado", S),
        ("importedefinitivo", dec(12, 3)),
        ("descuentos", T.ArrayType(nullable_schema(("coddescuento", L), ("porcentaje", dec(12, 3))))),
    ),
    key=("dni", "codagencia", "codoferta"),
    required=("dni", "codagencia", "codoferta"),
    foreign_keys=(
        ForeignKey(("dni",), "clientes", ("dni",)),
        ForeignKey(("codagencia", "codoferta"), "esrealizada", ("codagencia", "codoferta")),
    ),
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        MARCAS, COCHES, CONCESIONARIOS, CLIENTES, DISTRIBUCION, VENTAS,
        JOBS, DEPARTMENTS, EMPLOYEES, EMPLOYEE_CHANGES,
        RED_DISTRIBUCION, ENVIA_ENERGIA, BANDAS_PRECIO, SUCURSAL, ESREALIZADA, COMPRA,
    )
}

DEALER_TABLES = ("marcas", "coches", "concesionarios", "clientes", "distribucion", "ventas")
STAFF_TABLES = ("jobs", "departments", "employees")
GRID_TABLES = ("red_distribucion", "envia_energia")
