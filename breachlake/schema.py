"""Data model of the breach registry: the flat extract and the ten-table model.

Table and column names are Spanish because they are the stored interface that SQL users
and downstream jobs read; the Python API around them is English.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# The 19 columns of an extract file, in file order.
FLAT_COLUMNS = [
    "nombre_organizacion",
    "sector_organizacion",
    "pais_organizacion",
    "tamano_empleados_organizacion",
    "codigo_brecha",
    "fecha_ocurrencia",
    "fecha_deteccion",
    "vector_ataque",
    "severidad_incidente",
    "registros_afectados_total",
    "costo_estimado_total",
    "codigo_usuario",
    "pseudonimo_usuario",
    "email_hash_usuario",
    "pais_residencia_usuario",
    "fecha_registro_usuario",
    "tipo_dato_expuesto",
    "categoria_sensibilidad_dato",
    "fecha_notificacion_usuario",
]

# Where each staged line came from: extract file name and line number (header is line 1).
PROVENANCE_COLUMNS = ["archivo", "linea"]

FLAT_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in FLAT_COLUMNS])

STAGED_FLAT_SCHEMA = StructType(
    FLAT_TEXT_SCHEMA.fields
    + [StructField("archivo", StringType(), True), StructField("linea", LongType(), True)]
)

# The header line every extract file must start with.
EXPECTED_HEADER = ",".join(FLAT_COLUMNS)

# Declared widths (characters) of the extract columns that have one.
MAX_LENGTHS = {
    "nombre_organizacion": 100,
    "sector_organizacion": 50,
    "pais_organizacion": 50,
    "codigo_brecha": 10,
    "vector_ataque": 50,
    "severidad_incidente": 20,
    "codigo_usuario": 10,
    "pseudonimo_usuario": 50,
    "email_hash_usuario": 32,
    "pais_residencia_usuario": 50,
    "tipo_dato_expuesto": 50,
    "categoria_sensibilidad_dato": 20,
}

# Level labels shared by incident severity and data sensitivity, and their levels.
# Both spellings of the top label map to level 4; the catalogue names it "Critica".
LEVEL_LABELS = {"Baja": 1, "Media": 2, "Alta": 3, "Critica": 4, "Crítica": 4}
LEVEL_NAMES = {1: "Baja", 2: "Media", 3: "Alta", 4: "Critica"}
CRITICAL_LEVEL = 4

# Typed flat columns and the parse rule each must pass.
INTEGER_COLUMNS = ["tamano_empleados_organizacion", "registros_afectados_total"]
DECIMAL_COLUMNS = ["costo_estimado_total"]
DATE_COLUMNS = [
    "fecha_ocurrencia",
    "fecha_deteccion",
    "fecha_registro_usuario",
    "fecha_notificacion_usuario",
]

COST_TYPE = DecimalType(15, 2)

# The copy of the exposures arranged by user has one folder for this many consecutive user ids.
USER_FOLDER = "grupo_usuarios"
USERS_PER_FOLDER = 1 << 18


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.columns[0] if len(self.columns) == 1 else "(" + ", ".join(self.columns) + ")"


@dataclass(frozen=True)
class TableSpec:
    """One model table: its typed columns and the constraints the load must uphold."""

    name: str
    schema: StructType
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    natural_key: str | None = None
    level_column: str | None = None
    catalogue: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SECTOR = TableSpec(
    "sector_economico",
    _struct(("id_sector_economico", ShortType()), ("nombre_sector_economico", StringType())),
    ("id_sector_economico",),
    unique=(("nombre_sector_economico",),),
    natural_key="nombre_sector_economico",
    catalogue=True,
)
COUNTRY = TableSpec(
    "pais",
    _struct(("id_pais", ShortType()), ("nombre_pais", StringType())),
    ("id_pais",),
    unique=(("nombre_pais",),),
    natural_key="nombre_pais",
    catalogue=True,
)
VECTOR = TableSpec(
    "vector_ataque",
    _struct(("id_vector_ataque", ShortType()), ("nombre_vector_ataque", StringType())),
    ("id_vector_ataque",),
    unique=(("nombre_vector_ataque",),),
    natural_key="nombre_vector_ataque",
    catalogue=True,
)
SEVERITY = TableSpec(
    "severidad_incidente",
    _struct(
        ("id_severidad_incidente", ShortType()),
        ("nombre_severidad_incidente", StringType()),
        ("nivel_severidad_incidente", ShortType()),
    ),
    ("id_severidad_incidente",),
    unique=(("nombre_severidad_incidente",), ("nivel_severidad_incidente",)),
    natural_key="nivel_severidad_incidente",
    level_column="nivel_severidad_incidente",
    catalogue=True,
)
SENSITIVITY = TableSpec(
    "categoria_sensibilidad",
    _struct(
        ("id_categoria_sensibilidad", ShortType()),
        ("nombre_categoria_sensibilidad", StringType()),
        ("nivel_categoria_sensibilidad", ShortType()),
    ),
    ("id_categoria_sensibilidad",),
    unique=(("nombre_categoria_sensibilidad",), ("nivel_categoria_sensibilidad",)),
    natural_key="nivel_categoria_sensibilidad",
    level_column="nivel_categoria_sensibilidad",
    catalogue=True,
)
DATA_TYPE = TableSpec(
    "tipo_dato_expuesto",
    _struct(
        ("id_tipo_dato_expuesto", ShortType()),
        ("nombre_tipo_dato_expuesto", StringType()),
        ("id_categoria_sensibilidad", ShortType()),
    ),
    ("id_tipo_dato_expuesto",),
    unique=(("nombre_tipo_dato_expuesto",),),
    foreign_keys=(
        ForeignKey(("id_categoria_sensibilidad",), "categoria_sensibilidad", ("id_categoria_sensibilidad",)),
    ),
    natural_key="nombre_tipo_dato_expuesto",
    catalogue=True,
)
ORGANIZATION = TableSpec(
    "organizacion",
    _struct(
        ("id_organizacion", LongType()),
        ("nombre_organizacion", StringType()),
        ("id_sector_economico", ShortType()),
        ("id_pais_organizacion", ShortType()),
        ("tamano_empleado_organizacion", IntegerType()),
    ),
    ("id_organizacion",),
    unique=(("nombre_organizacion",),),
    foreign_keys=(
        ForeignKey(("id_sector_economico",), "sector_economico", ("id_sector_economico",)),
        ForeignKey(("id_pais_organizacion",), "pais", ("id_pais",)),
    ),
    natural_key="nombre_organizacion",
)
BREACH = TableSpec(
    "brecha_seguridad",
    _struct(
        ("id_brecha_seguridad", LongType()),
        ("codigo_brecha", StringType()),
        ("id_organizacion", LongType()),
        ("id_vector_ataque", ShortType()),
        ("id_severidad_incidente", ShortType()),
        ("fecha_ocurrencia_brecha", DateType()),
        ("fecha_deteccion_brecha", DateType()),
        ("registros_afectados_total_brecha", IntegerType()),
        ("costo_estimado_total_brecha", COST_TYPE),
    ),
    ("id_brecha_seguridad",),
    unique=(("codigo_brecha",), ("id_brecha_seguridad", "id_organizacion")),
    foreign_keys=(
        ForeignKey(("id_organizacion",), "organizacion", ("id_organizacion",)),
        ForeignKey(("id_vector_ataque",), "vector_ataque", ("id_vector_ataque",)),
        ForeignKey(("id_severidad_incidente",), "severidad_incidente", ("id_severidad_incidente",)),
    ),
    natural_key="codigo_brecha",
)
USER = TableSpec(
    "usuario",
    _struct(
        ("id_usuario", LongType()),
        ("codigo_usuario", StringType()),
        ("pseudonimo_usuario", StringType()),
        ("email_hash_usuario", StringType()),
        ("id_pais_residencia_usuario", ShortType()),
        ("id_organizacion", LongType()),
        ("fecha_registro_usuario", DateType()),
    ),
    ("id_usuario",),
    unique=(
        ("codigo_usuario",),
        ("pseudonimo_usuario",),
        ("email_hash_usuario",),
        ("id_usuario", "id_organizacion"),
    ),
    foreign_keys=(
        ForeignKey(("id_pais_residencia_usuario",), "pais", ("id_pais",)),
        ForeignKey(("id_organizacion",), "organizacion", ("id_organizacion",)),
    ),
    natural_key="codigo_usuario",
)
EXPOSURE = TableSpec(
    "brecha_usuario_tipo_dato",
    _struct(
        ("id_brecha_seguridad", LongType()),
        ("id_usuario", LongType()),
        ("id_tipo_dato_expuesto", ShortType()),
        ("id_organizacion", LongType()),
        ("fecha_notificacion_usuario", DateType()),
    ),
    ("id_brecha_seguridad", "id_usuario", "id_tipo_dato_expuesto"),
    foreign_keys=(
        ForeignKey(("id_tipo_dato_expuesto",), "tipo_dato_expuesto", ("id_tipo_dato_expuesto",)),
        ForeignKey(("id_brecha_seguridad", "id_organizacion"), "brecha_seguridad", ("id_brecha_seguridad", "id_organizacion")),
        ForeignKey(("id_usuario", "id_organizacion"), "usuario", ("id_usuario", "id_organizacion")),
    ),
)

# Parents before children: the order tables are built, written and counted in.
TABLES: tuple[TableSpec, ...] = (
    SECTOR,
    COUNTRY,
    VECTOR,
    SEVERITY,
    SENSITIVITY,
    DATA_TYPE,
    ORGANIZATION,
    BREACH,
    USER,
    EXPOSURE,
)
TABLE_NAMES = [t.name for t in TABLES]

#: The column by which a table is searched. Its rows are stored in this order, and the smallest and largest
#: value of each stored file are kept.
SEARCHED = {BREACH.name: "fecha_deteccion_brecha", USER.name: "codigo_usuario"}
SPECS = {t.name: t for t in TABLES}


@dataclass
class Model:
    """The ten model tables as DataFrames, keyed by stored table name."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    exposure_by_user: DataFrame | None = None
    #: Reads a stored table's files that may hold values of its search column between two given ones.
    read_between: Callable[[str, object, object], DataFrame] | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def sector(self) -> DataFrame:
        return self.tables["sector_economico"]

    @property
    def country(self) -> DataFrame:
        return self.tables["pais"]

    @property
    def vector(self) -> DataFrame:
        return self.tables["vector_ataque"]

    @property
    def severity(self) -> DataFrame:
        return self.tables["severidad_incidente"]

    @property
    def sensitivity(self) -> DataFrame:
        return self.tables["categoria_sensibilidad"]

    @property
    def data_type(self) -> DataFrame:
        return self.tables["tipo_dato_expuesto"]

    @property
    def organization(self) -> DataFrame:
        return self.tables["organizacion"]

    @property
    def breach(self) -> DataFrame:
        return self.tables["brecha_seguridad"]

    @property
    def user(self) -> DataFrame:
        return self.tables["usuario"]

    @property
    def exposure(self) -> DataFrame:
        return self.tables["brecha_usuario_tipo_dato"]

    def exposures_of(self, user_id: int | None) -> DataFrame:
        """One user's exposures; read from the copy arranged by user where the model has one."""
        own = F.col("id_usuario") == F.lit(user_id).cast("bigint")
        if self.exposure_by_user is None:
            return self.exposure.where(own)
        folder = F.col(USER_FOLDER) == F.lit(None if user_id is None else user_id // USERS_PER_FOLDER).cast("bigint")
        return self.exposure_by_user.where(folder & own).drop(USER_FOLDER)

    def exposures_of_users(self, users: DataFrame) -> DataFrame:
        """Exposures that can belong to these users (``id_usuario``), from the copy arranged by user.

        The numbers of its folders, each of USERS_PER_FOLDER users, are listed on the driver, as the
        scan lists the folders themselves.
        """
        if self.exposure_by_user is None:
            return self.exposure
        folders = users.select(F.floor(F.col("id_usuario") / USERS_PER_FOLDER).alias("folder")).distinct().collect()
        return self.exposure_by_user.where(F.col(USER_FOLDER).isin([row.folder for row in folders])).drop(USER_FOLDER)

    def rows_between(self, name: str, lowest: object, highest: object) -> DataFrame:
        """A table's rows whose search column lies between two values, from as few stored files as possible."""
        rows = self.tables[name] if self.read_between is None else self.read_between(name, lowest, highest)
        return rows.where(F.col(SEARCHED[name]).between(F.lit(lowest), F.lit(highest)))

    def with_table(self, name: str, df: DataFrame) -> "Model":
        tables = dict(self.tables)
        tables[name] = df
        return Model(tables, None if name == EXPOSURE.name else self.exposure_by_user, None if name in SEARCHED else self.read_between)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a table's columns in declared order, cast to declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])
