"""Normalisation of the flat extract into the ten model tables (lenient and strict rules).

Every builder takes the staged extract (19 text columns plus ``archivo`` and ``linea``), the
parent tables it looks names up in, and optionally the stored table it extends. With a stored
table, only absent natural keys are added and their ids continue after the stored maximum, so the
same builders serve a first load and an append: given a stored table, a builder returns only
the rows to add, and the caller looks children up in the stored rows plus the added ones. With
``EarlierIds`` they build whole tables under the ids of an earlier version.

Scale notes:
* Each builder selects only the columns it needs, so Parquet scans prune to them.
* Entities are deduplicated on distinct attribute tuples with a map-side ``min(struct)``
  aggregate; a hot organisation or breach collapses to one row per task before the shuffle.
* Catalogues are bounded by their ``smallint`` ids and are broadcast; entities are never
  broadcast by hint, adaptive execution decides from their measured size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.functions import label_level, level_name, parse_date, parse_decimal, parse_integer
from breachlake.operators.keys import append_new_keys, catalogue_ids, dedup_by_key, max_id, narrow_to, surrogate_keys
from breachlake.schema import (
    BREACH,
    COUNTRY,
    DATA_TYPE,
    EXPOSURE,
    ORGANIZATION,
    SECTOR,
    SENSITIVITY,
    SEVERITY,
    USER,
    VECTOR,
    Model,
    conform,
)

EXPOSURE_KEY = ["codigo_brecha", "codigo_usuario", "tipo_dato_expuesto"]
LINE_KEYS = ["nombre_organizacion", "codigo_brecha", "codigo_usuario", "tipo_dato_expuesto"]


#: Parsed companions of the extract's typed and labelled columns.
_PARSED = {
    "_size": (parse_integer, "tamano_empleados_organizacion"),
    "_occurred": (parse_date, "fecha_ocurrencia"),
    "_detected": (parse_date, "fecha_deteccion"),
    "_severity": (label_level, "severidad_incidente"),
    "_records": (parse_integer, "registros_afectados_total"),
    "_cost": (parse_decimal, "costo_estimado_total"),
    "_hash": (F.lower, "email_hash_usuario"),
    "_registered": (parse_date, "fecha_registro_usuario"),
    "_sensitivity": (label_level, "categoria_sensibilidad_dato"),
    "_notified": (parse_date, "fecha_notificacion_usuario"),
}


def typed_flat(flat: DataFrame) -> DataFrame:
    """The extract, or some of its columns, with parsed companions of those present.

    Parsed columns are prefixed with ``_``; the text columns stay as given. Nothing is
    evaluated until a builder selects what it needs.
    """
    return flat.select("*", *(parse(source).alias(name) for name, (parse, source) in _PARSED.items() if source in flat.columns))


@dataclass
class ExtractValues:
    """What an extract says of each kind of entity, without its repetitions.

    An extract repeats organisation, breach and user on every line. These tables hold each
    combination of their attributes once, so the builders and checks of catalogues and entities
    needn't read the extract again.
    """

    organizations: DataFrame
    breaches: DataFrame
    users: DataFrame
    data_types: DataFrame

    @property
    def countries(self) -> DataFrame:
        return self.organizations.select("pais_organizacion").unionByName(self.users.select("pais_residencia_usuario"), allowMissingColumns=True)


VALUE_COLUMNS = {
    "organizations": ["nombre_organizacion", "sector_organizacion", "pais_organizacion", "tamano_empleados_organizacion"],
    "breaches": [
        "codigo_brecha",
        "nombre_organizacion",
        "vector_ataque",
        "severidad_incidente",
        "fecha_ocurrencia",
        "fecha_deteccion",
        "registros_afectados_total",
        "costo_estimado_total",
    ],
    "users": ["codigo_usuario", "pseudonimo_usuario", "email_hash_usuario", "pais_residencia_usuario", "nombre_organizacion", "fecha_registro_usuario"],
    "data_types": ["tipo_dato_expuesto", "categoria_sensibilidad_dato"],
}


# --- catalogues -----------------------------------------------------------------------------


@dataclass
class EarlierIds:
    """A stored table that a builder takes ids from, while it builds all rows anew.

    Keys that the table knows keep their ids; others are numbered after its largest.
    """

    table: DataFrame


Existing = DataFrame | EarlierIds | None


def _numbered(rows: DataFrame, spec, existing: Existing, number: Callable = catalogue_ids) -> DataFrame:
    """Ids for rows of distinct natural keys: from 1, or only new keys after a stored table's ids."""
    key, id_col = spec.natural_key, spec.columns[0]
    if existing is None:
        return conform(number(rows, key, id_col), spec)
    stored = existing.table if isinstance(existing, EarlierIds) else existing
    fresh = conform(number(append_new_keys(stored, rows, key), key, id_col, start=max_id(stored, id_col) + 1), spec)
    if isinstance(existing, EarlierIds):
        fresh = fresh.unionByName(conform(rows.join(stored.select(key, id_col), key), spec))
    return fresh


def _named_catalogue(values: DataFrame, spec, existing: Existing) -> DataFrame:
    """Distinct non-null names, numbered in name order."""
    return _numbered(values.where(F.col(spec.natural_key).isNotNull()).distinct(), spec, existing)


def dim_sector(flat: DataFrame, existing: Existing = None) -> DataFrame:
    """``sector_economico``: one row per distinct sector name, ids by name."""
    values = flat.select(F.col("sector_organizacion").alias("nombre_sector_economico"))
    return _named_catalogue(values, SECTOR, existing)


def dim_country(flat: DataFrame, existing: Existing = None) -> DataFrame:
    """``pais``: organisation and residence countries together, from a single scan."""
    values = flat.select(
        F.explode(F.array("pais_organizacion", "pais_residencia_usuario")).alias("nombre_pais")
    )
    return _named_catalogue(values, COUNTRY, existing)


def dim_attack_vector(flat: DataFrame, existing: Existing = None) -> DataFrame:
    """``vector_ataque``: one row per distinct attack vector name."""
    values = flat.select(F.col("vector_ataque").alias("nombre_vector_ataque"))
    return _named_catalogue(values, VECTOR, existing)


def _level_catalogue(levels: DataFrame, spec, existing: Existing) -> DataFrame:
    """One row per level present, named by level; ids follow the level."""
    _, name_col, level_col = spec.columns
    present = levels.where(F.col(level_col).isNotNull()).distinct()
    return _numbered(present.withColumn(name_col, level_name(level_col)), spec, existing)


def dim_severity(flat: DataFrame, existing: Existing = None) -> DataFrame:
    """``severidad_incidente``: levels present among the severity labels; both top spellings merge."""
    levels = flat.select(label_level("severidad_incidente").alias("nivel_severidad_incidente"))
    return _level_catalogue(levels, SEVERITY, existing)


def dim_sensitivity(flat: DataFrame, existing: Existing = None) -> DataFrame:
    """``categoria_sensibilidad``: levels present among the sensitivity labels."""
    levels = flat.select(label_level("categoria_sensibilidad_dato").alias("nivel_categoria_sensibilidad"))
    return _level_catalogue(levels, SENSITIVITY, existing)


def data_type_levels(flat: DataFrame) -> DataFrame:
    """Per data type name: how many sensitivity levels its lines give, and the level."""
    pairs = (
        flat.where(F.col("tipo_dato_expuesto").isNotNull() & F.col("categoria_sensibilidad_dato").isNotNull())
        .select(
            F.col("tipo_dato_expuesto").alias("nombre_tipo_dato_expuesto"),
            label_level("categoria_sensibilidad_dato").alias("nivel_categoria_sensibilidad"),
        )
        .distinct()
    )
    return pairs.groupBy("nombre_tipo_dato_expuesto").agg(
        F.count(F.lit(1)).alias("niveles"), F.min("nivel_categoria_sensibilidad").alias("nivel_categoria_sensibilidad")
    )


def dim_data_type(flat: DataFrame, sensitivity: DataFrame, existing: Existing = None) -> DataFrame:
    """``tipo_dato_expuesto``: one row per type name, linked to its sensitivity category."""
    types = data_type_levels(flat).join(
        F.broadcast(sensitivity.select("nivel_categoria_sensibilidad", "id_categoria_sensibilidad")),
        "nivel_categoria_sensibilidad",
    )
    return _numbered(types.select("nombre_tipo_dato_expuesto", "id_categoria_sensibilidad"), DATA_TYPE, existing)


# --- entities -------------------------------------------------------------------------------


def _entity(rows: DataFrame, spec, existing: Existing) -> DataFrame:
    """Deduplicates attribute tuples per natural key and numbers new keys in key order."""
    key, id_col = spec.natural_key, spec.columns[0]
    attrs = [c for c in spec.columns if c not in (key, id_col)]
    return _numbered(dedup_by_key(rows.select(key, *attrs), key, attrs), spec, existing, surrogate_keys)


def organization_rows(flat: DataFrame, sector: DataFrame, country: DataFrame) -> DataFrame:
    """Distinct organisation tuples of lines that name the organisation, sector and country."""
    t = typed_flat(flat)
    rows = (
        t.where(
            F.col("nombre_organizacion").isNotNull()
            & F.col("sector_organizacion").isNotNull()
            & F.col("pais_organizacion").isNotNull()
        )
        .select(
            "nombre_organizacion",
            F.col("sector_organizacion").alias("nombre_sector_economico"),
            F.col("pais_organizacion").alias("nombre_pais"),
            F.col("_size").alias("tamano_empleado_organizacion"),
        )
        .distinct()
    )
    return (
        rows.join(F.broadcast(sector), "nombre_sector_economico")
        .join(F.broadcast(country.withColumnRenamed("id_pais", "id_pais_organizacion")), "nombre_pais")
    )


def entity_organization(
    flat: DataFrame, sector: DataFrame, country: DataFrame, existing: Existing = None
) -> DataFrame:
    """``organizacion``: one row per organisation name; conflicting lines keep one whole tuple."""
    return _entity(organization_rows(flat, sector, country), ORGANIZATION, existing)


def breach_rows(flat: DataFrame, organization: DataFrame, vector: DataFrame, severity: DataFrame) -> DataFrame:
    """Distinct breach tuples of lines whose organisation, vector and severity are catalogued."""
    t = typed_flat(flat)
    rows = (
        t.where(F.col("codigo_brecha").isNotNull())
        .select(
            "codigo_brecha",
            "nombre_organizacion",
            F.col("vector_ataque").alias("nombre_vector_ataque"),
            F.col("_severity").alias("nivel_severidad_incidente"),
            F.col("_occurred").alias("fecha_ocurrencia_brecha"),
            F.col("_detected").alias("fecha_deteccion_brecha"),
            F.col("_records").alias("registros_afectados_total_brecha"),
            F.col("_cost").alias("costo_estimado_total_brecha"),
        )
        .distinct()
    )
    return (
        rows.join(organization.select("nombre_organizacion", "id_organizacion"), "nombre_organizacion")
        .join(F.broadcast(vector), "nombre_vector_ataque")
        .join(F.broadcast(severity.select("nivel_severidad_incidente", "id_severidad_incidente")), "nivel_severidad_incidente")
    )


def entity_breach(
    flat: DataFrame,
    organization: DataFrame,
    vector: DataFrame,
    severity: DataFrame,
    existing: Existing = None,
) -> DataFrame:
    """``brecha_seguridad``: one row per breach code with typed dates, records and cost."""
    return _entity(breach_rows(flat, organization, vector, severity), BREACH, existing)


def user_rows(flat: DataFrame, organization: DataFrame, country: DataFrame) -> DataFrame:
    """Distinct user tuples (hash lower-cased) of lines whose organisation and residence are catalogued."""
    t = typed_flat(flat)
    rows = (
        t.where(F.col("codigo_usuario").isNotNull())
        .select(
            "codigo_usuario",
            "pseudonimo_usuario",
            F.col("_hash").alias("email_hash_usuario"),
            F.col("pais_residencia_usuario").alias("nombre_pais"),
            "nombre_organizacion",
            F.col("_registered").alias("fecha_registro_usuario"),
        )
        .distinct()
    )
    return (
        rows.join(organization.select("nombre_organizacion", "id_organizacion"), "nombre_organizacion")
        .join(F.broadcast(country.withColumnRenamed("id_pais", "id_pais_residencia_usuario")), "nombre_pais")
    )


def entity_user(
    flat: DataFrame, organization: DataFrame, country: DataFrame, existing: Existing = None
) -> DataFrame:
    """``usuario``: one row per user code; the hash is stored lower-case."""
    return _entity(user_rows(flat, organization, country), USER, existing)


# --- exposures ------------------------------------------------------------------------------


def exposure_groups(flat: DataFrame, organization: DataFrame | None = None) -> DataFrame:
    """Lines with all four keys, grouped by exposure key and the line's organisation.

    Keeps the line count, the earliest notification date, and whether the group's first line (in
    file and line order; later lines are repeats) lacks a parsable date. The aggregate is
    partial, so repeated lines of a hot breach combine map-side.

    With ``organization``, lines carry the ids of organisations (``_line_org``) instead of their long
    names, which stay only where they are unknown. They are then grouped where their users are looked
    up, so that one shuffle serves both; repeated lines combine after it.
    """
    t = typed_flat(flat)
    keyed = t.where(F.col("nombre_organizacion").isNotNull() & F.col("codigo_brecha").isNotNull()
                    & F.col("codigo_usuario").isNotNull() & F.col("tipo_dato_expuesto").isNotNull())
    keys = [*EXPOSURE_KEY, "nombre_organizacion"]
    if organization is not None:
        ids = organization.select("nombre_organizacion", F.col("id_organizacion").alias("_line_org"))
        unknown = F.when(F.col("_line_org").isNull(), F.col("nombre_organizacion"))
        keyed = keyed.join(ids, "nombre_organizacion", "left").withColumn("nombre_organizacion", unknown)
        keys.append("_line_org")
        keyed = keyed.select(*keys, "_notified", "archivo", "linea").repartition("codigo_usuario")
    return keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("_notified").alias("fecha_notificacion_usuario"),
        F.min_by(F.col("_notified").isNull(), F.struct("archivo", "linea")).cast("int").alias("_bad_dates"),
    )


def resolve_exposures(
    groups: DataFrame,
    breach: DataFrame,
    user: DataFrame,
    data_type: DataFrame,
    organization: DataFrame,
    narrow: bool = False,
) -> DataFrame:
    """Attaches ids to exposure groups and flags whether each may be stored.

    A group is kept when its breach, user and data type are stored and the line's organisation
    is the one stored for both the breach and the user. With ``narrow`` (appends of a delivery
    much smaller than the model), the stored breaches and users are first cut down to the codes
    the delivery names, so the lookups do not shuffle whole entity tables.
    """
    if narrow:
        breach = narrow_to(breach, groups, ["codigo_brecha"])
        user = narrow_to(user, groups, ["codigo_usuario"])
    breaches = breach.select("codigo_brecha", "id_brecha_seguridad", F.col("id_organizacion").alias("_b_org"))
    users = user.select("codigo_usuario", "id_usuario", F.col("id_organizacion").alias("_u_org"))
    types = data_type.select(F.col("nombre_tipo_dato_expuesto").alias("tipo_dato_expuesto"), "id_tipo_dato_expuesto")
    if "_line_org" in groups.columns:
        names = organization.select(F.col("id_organizacion").alias("_line_org"), F.col("nombre_organizacion").alias("_known_name"))
        joined = (
            groups.join(users, "codigo_usuario", "left")
            .join(breaches, "codigo_brecha", "left")
            .withColumn("_own_breach", F.col("_line_org") == F.col("_b_org"))
            .join(names, "_line_org", "left")
            .withColumn("nombre_organizacion", F.coalesce("nombre_organizacion", "_known_name"))
            .drop("_line_org", "_known_name")
        )
    else:
        names = organization.select(F.col("id_organizacion").alias("_b_org"), F.col("nombre_organizacion").alias("_b_org_name"))
        # The names are compared before the users are joined, so that they needn't be shuffled again.
        joined = (
            groups.join(breaches.join(names, "_b_org"), "codigo_brecha", "left")
            .withColumn("_own_breach", F.col("nombre_organizacion") == F.col("_b_org_name"))
            .drop("_b_org_name")
            .join(users, "codigo_usuario", "left")
        )
    joined = joined.join(F.broadcast(types), "tipo_dato_expuesto", "left")
    ok = (
        F.col("id_brecha_seguridad").isNotNull()
        & F.col("id_usuario").isNotNull()
        & F.col("id_tipo_dato_expuesto").isNotNull()
        & F.col("_own_breach")
        & (F.col("_u_org") == F.col("_b_org"))
    )
    return joined.withColumn("_kept", F.coalesce(ok, F.lit(False))).withColumn("id_organizacion", F.col("_b_org"))


def bridge_lenient(
    flat: DataFrame,
    breach: DataFrame,
    user: DataFrame,
    data_type: DataFrame,
    organization: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """``brecha_usuario_tipo_dato``: one row per kept exposure key with its earliest notification."""
    resolved = resolve_exposures(exposure_groups(flat), breach, user, data_type, organization)
    rows = conform(resolved.where("_kept"), EXPOSURE)
    if existing is None:
        return rows
    return append_new_keys(existing, rows, list(EXPOSURE.primary_key))


def lenient_drop_report(flat: DataFrame, resolved: DataFrame) -> DataFrame:
    """Lines per outcome: ``sin_clave``, ``sin_entidad``, ``repetida`` and ``cargada``.

    ``resolved`` is ``resolve_exposures`` over the same extract. The four counts sum to the
    extract's line count and ``cargada`` equals the exposure rows built from it.
    """
    missing_key = F.lit(False)
    for c in LINE_KEYS:
        missing_key = missing_key | F.col(c).isNull()
    no_key = flat.agg(F.count_if(missing_key).alias("sin_clave"))
    outcome = resolved.agg(
        F.coalesce(F.sum(F.when(~F.col("_kept"), F.col("_lines"))), F.lit(0)).alias("sin_entidad"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("_lines") - 1)), F.lit(0)).alias("repetida"),
        F.count_if(F.col("_kept")).alias("cargada"),
    )
    counts = no_key.unionByName(outcome, allowMissingColumns=True)
    counts = counts.agg(
        F.sum("sin_clave").alias("sin_clave"),
        F.sum("sin_entidad").alias("sin_entidad"),
        F.sum("repetida").alias("repetida"),
        F.sum("cargada").alias("cargada"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("motivo"), F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("filas"))
                    for m in ("sin_clave", "sin_entidad", "repetida", "cargada")
                ]
            )
        ).alias("r")
    ).select("r.*")


def bridge_strict_rows(
    flat: DataFrame, breach: DataFrame, user: DataFrame, data_type: DataFrame
) -> DataFrame:
    """One candidate exposure per line, with the ids strict loading would store, or NULLs.

    The organisation comes from the breach; ``_user_org`` is kept for the mismatch gate.
    """
    t = typed_flat(flat)
    return (
        t.select("archivo", "linea", *LINE_KEYS, F.col("_notified").alias("fecha_notificacion_usuario"))
        .join(breach.select("codigo_brecha", "id_brecha_seguridad", "id_organizacion"), "codigo_brecha", "left")
        .join(user.select("codigo_usuario", "id_usuario", F.col("id_organizacion").alias("_user_org")), "codigo_usuario", "left")
        .join(
            F.broadcast(
                data_type.select(F.col("nombre_tipo_dato_expuesto").alias("tipo_dato_expuesto"), "id_tipo_dato_expuesto")
            ),
            "tipo_dato_expuesto",
            "left",
        )
    )


def build_in_memory(flat: DataFrame) -> Model:
    """The whole lenient model as lazy DataFrames, without storing or gating anything.

    Useful for small extracts and tests; loads use ``breachlake.plans.load`` which stores each
    table before building its children and runs every gate.
    """
    sector = dim_sector(flat)
    country = dim_country(flat)
    vector = dim_attack_vector(flat)
    severity = dim_severity(flat)
    sensitivity = dim_sensitivity(flat)
    data_type = dim_data_type(flat, sensitivity)
    organization = entity_organization(flat, sector, country)
    breach = entity_breach(flat, organization, vector, severity)
    user = entity_user(flat, organization, country)
    exposure = bridge_lenient(flat, breach, user, data_type, organization)
    return Model(
        {
            "sector_economico": sector,
            "pais": country,
            "vector_ataque": vector,
            "severidad_incidente": severity,
            "categoria_sensibilidad": sensitivity,
            "tipo_dato_expuesto": data_type,
            "organizacion": organization,
            "brecha_seguridad": breach,
            "usuario": user,
            "brecha_usuario_tipo_dato": exposure,
        }
    )


# --- reference SQL ---------------------------------------------------------------------------
# The same model stated in plain SQL (DuckDB dialect) over a view ``sabana``; tests compare the
# Spark builders with it. Each constant below is the model's common table expressions followed
# by one final query.

LENIENT_MODEL_SQL = (Path(__file__).with_name("lenient_model.sql")).read_text(encoding="utf-8")

LENIENT_LOAD_COUNTS_SQL = LENIENT_MODEL_SQL + """
SELECT 'sector_economico' AS tabla, count(*)::BIGINT AS registros FROM sector_economico
UNION ALL SELECT 'pais', count(*) FROM pais
UNION ALL SELECT 'vector_ataque', count(*) FROM vector_ataque
UNION ALL SELECT 'severidad_incidente', count(*) FROM severidad_incidente
UNION ALL SELECT 'categoria_sensibilidad', count(*) FROM categoria_sensibilidad
UNION ALL SELECT 'tipo_dato_expuesto', count(*) FROM tipo_dato_expuesto
UNION ALL SELECT 'organizacion', count(*) FROM organizacion
UNION ALL SELECT 'brecha_seguridad', count(*) FROM brecha_seguridad
UNION ALL SELECT 'usuario', count(*) FROM usuario
UNION ALL SELECT 'brecha_usuario_tipo_dato', count(*) FROM brecha_usuario_tipo_dato
"""

SECTOR_CATALOGUE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM sector_economico"
COUNTRY_CATALOGUE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM pais"
ATTACK_VECTOR_CATALOGUE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM vector_ataque"
SEVERITY_CATALOGUE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM severidad_incidente"
SENSITIVITY_CATALOGUE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM categoria_sensibilidad"
DATA_TYPE_CATALOGUE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM tipo_dato_expuesto"
ORGANIZATION_TABLE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM organizacion"
BREACH_TABLE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM brecha_seguridad"
USER_TABLE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM usuario"
EXPOSURE_TABLE_SQL = LENIENT_MODEL_SQL + "SELECT * FROM brecha_usuario_tipo_dato"

LENIENT_DROP_REPORT_SQL = LENIENT_MODEL_SQL + """
SELECT 'sin_clave' AS motivo, count(*)::BIGINT AS filas FROM sabana
  WHERE nombre_organizacion IS NULL OR codigo_brecha IS NULL OR codigo_usuario IS NULL OR tipo_dato_expuesto IS NULL
UNION ALL SELECT 'sin_entidad', COALESCE(sum(lineas) FILTER (WHERE NOT kept), 0)::BIGINT FROM exposure_resolved
UNION ALL SELECT 'repetida', COALESCE(sum(lineas - 1) FILTER (WHERE kept), 0)::BIGINT FROM exposure_resolved
UNION ALL SELECT 'cargada', count(*)::BIGINT FROM brecha_usuario_tipo_dato
"""

USER_SURROGATE_KEYS_SQL = """
SELECT codigo_usuario, CAST(row_number() OVER (ORDER BY codigo_usuario) AS BIGINT) AS id_usuario
FROM (SELECT DISTINCT codigo_usuario FROM sabana WHERE codigo_usuario IS NOT NULL)
"""
