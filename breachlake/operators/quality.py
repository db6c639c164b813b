"""Integrity and business-rule checks, each a Spark job that returns its violations.

Parquet enforces no key, uniqueness, reference or range constraint, so the load runs these
checks itself. A *gate* blocks publishing when it finds anything; an *audit* only reports.
Row-level checks of one table share a single aggregation; only key checks shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.functions import is_valid_hash, label_level, parse_date, parse_decimal, parse_integer
from breachlake.schema import (
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    FLAT_COLUMNS,
    INTEGER_COLUMNS,
    LEVEL_LABELS,
    MAX_LENGTHS,
    SPECS,
    TABLES,
    Model,
)


def _rows(pairs: list[tuple[str, F.Column]], name_col: str, value_col: str, value_type: str) -> F.Column:
    """An ``explode`` of (name, value) structs: turns one aggregated row into one row per name."""
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias(name_col), v.cast(value_type).alias(value_col)) for n, v in pairs])
    ).alias("_r")


# --- checks on the staged extract -----------------------------------------------------------


def check_not_null(flat: DataFrame) -> DataFrame:
    """NULL count of each of the 19 extract columns; an empty string is a value."""
    agg = flat.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FLAT_COLUMNS])
    return agg.select(_rows([(c, F.col(c)) for c in FLAT_COLUMNS], "columna", "nulos", "bigint")).select("_r.*")


def check_max_length(flat: DataFrame) -> DataFrame:
    """Per column with a declared width: values longer than it, in characters."""
    agg = flat.agg(*[F.count_if(F.char_length(c) > w).alias(c) for c, w in MAX_LENGTHS.items()])
    exploded = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("columna"), F.lit(w).cast("int").alias("ancho"), F.col(c).cast("bigint").alias("excedidos")
                )
                for c, w in MAX_LENGTHS.items()
            ]
        )
    ).alias("_r")
    return agg.select(exploded).select("_r.*")


def cast_failures(flat: DataFrame) -> DataFrame:
    """Per typed column: present values that do not parse exactly as its type."""
    parsers = (
        [(c, parse_integer) for c in INTEGER_COLUMNS]
        + [(c, parse_decimal) for c in DECIMAL_COLUMNS]
        + [(c, parse_date) for c in DATE_COLUMNS]
    )
    agg = flat.agg(*[F.count_if(F.col(c).isNotNull() & p(c).isNull()).alias(c) for c, p in parsers])
    return agg.select(_rows([(c, F.col(c)) for c, _ in parsers], "columna", "fallos", "bigint")).select("_r.*")


LABEL_COLUMNS = ["severidad_incidente", "categoria_sensibilidad_dato"]


def check_label_domain(flat: DataFrame) -> DataFrame:
    """Per label column: the distinct unknown labels, sorted and joined by ', ', or NULL.

    Labels are made distinct before they meet in one row, so that an extract with its columns shifted
    brings each wrong value there once.
    """
    listed = []
    for c in LABEL_COLUMNS:
        if c in flat.columns:
            unknown = flat.select(c).where(~F.col(c).isin(list(LEVEL_LABELS))).distinct()
            labels = F.array_sort(F.collect_list(c))
            listed.append(unknown.agg(F.when(F.count(c) > 0, F.array_join(labels, ", ")).alias("etiquetas")).select(F.lit(c).alias("columna"), "etiquetas"))
    return reduce(DataFrame.unionByName, listed)


def extract_profile(flat: DataFrame) -> DataFrame:
    """One aggregation pass over the extract for the load's row-level gates.

    Gives, in a single row: the parse failures of every typed column (``cast_<col>``), the width overruns of every declared
    column (``len_<col>``), the measures out of bounds (``bound_<col>``), the detections before
    their occurrence (``order_<col>``) and the hashes that are not 32 hex digits once lower-cased
    (``bad_hashes``). Every line counts, whichever of a key's variants the load would keep. The checks that report these separately read the same columns; the load
    reads them once. Given some of the extract's columns, it has the counters of these.
    """
    parsers = (
        [(c, parse_integer) for c in INTEGER_COLUMNS]
        + [(c, parse_decimal) for c in DECIMAL_COLUMNS]
        + [(c, parse_date) for c in DATE_COLUMNS]
    )
    h = F.col("email_hash_usuario")
    counters = [(c, f"cast_{c}", F.col(c).isNotNull() & p(c).isNull()) for c, p in parsers]
    counters += [(c, f"len_{c}", F.char_length(c) > w) for c, w in MAX_LENGTHS.items()]
    counters += [
        ("tamano_empleados_organizacion", "bound_tamano_empleados_organizacion", parse_integer("tamano_empleados_organizacion") <= 0),
        ("registros_afectados_total", "bound_registros_afectados_total", parse_integer("registros_afectados_total") < 0),
        ("costo_estimado_total", "bound_costo_estimado_total", parse_decimal("costo_estimado_total") < 0),
        ("fecha_deteccion", "order_fecha_deteccion", parse_date("fecha_deteccion") < parse_date("fecha_ocurrencia")),
        ("email_hash_usuario", "bad_hashes", h.isNotNull() & ~is_valid_hash(F.lower(h))),
    ]
    return flat.agg(*[F.count_if(faulty).alias(name) for column, name, faulty in counters if column in flat.columns])


def profile_violations(profile: DataFrame) -> DataFrame:
    """Every failed counter of an extract profile as a row (``gate``, ``columna``, ``detalle``).

    ``gate`` is ``cast``, ``len``, ``bound``, ``order`` or ``hash``. All rows come from one projection of
    the profile, so gates that filter it by ``gate`` share one aggregation (exchange reuse)
    instead of each pruning it into a separate scan.
    """
    entries = []
    for prefix in ("cast_", "len_", "bound_", "order_"):
        for c in [c for c in profile.columns if c.startswith(prefix)]:
            entries.append(
                F.struct(
                    F.lit(prefix[:-1]).alias("gate"),
                    F.lit(c[len(prefix):]).alias("columna"),
                    F.when(F.col(c) > 0, F.col(c).cast("string")).alias("detalle"),
                )
            )
    if "bad_hashes" in profile.columns:
        entries.append(
            F.struct(
                F.lit("hash").alias("gate"),
                F.lit("email_hash_usuario").alias("columna"),
                F.when(F.col("bad_hashes") > 0, F.col("bad_hashes").cast("string")).alias("detalle"),
            )
        )
    return profile.select(F.explode(F.array(*entries)).alias("_r")).select("_r.*").where(F.col("detalle").isNotNull())


def with_line_faults(flat: DataFrame) -> DataFrame:
    """The extract with ``faltas``: each line's own faults as (columna, falta, valor).

    Faults are a missing value (``vacio``), one too long (``largo``), unparsable (``tipo``), an
    unknown label (``etiqueta``), a malformed hash (``hash``), a measure out of bounds
    (``rango``) and a detection before the occurrence (``orden``). Faults between lines, such as
    repeated keys, are not looked for.
    """
    parsers = dict.fromkeys(INTEGER_COLUMNS, parse_integer) | dict.fromkeys(DECIMAL_COLUMNS, parse_decimal) | dict.fromkeys(DATE_COLUMNS, parse_date)
    tests = [(c, "vacio", F.col(c).isNull()) for c in FLAT_COLUMNS]
    tests += [(c, "largo", F.char_length(c) > width) for c, width in MAX_LENGTHS.items()]
    tests += [(c, "tipo", F.col(c).isNotNull() & parse(c).isNull()) for c, parse in parsers.items()]
    tests += [(c, "etiqueta", ~F.col(c).isin(list(LEVEL_LABELS))) for c in LABEL_COLUMNS]
    tests += [
        ("email_hash_usuario", "hash", ~is_valid_hash(F.lower("email_hash_usuario"))),
        ("tamano_empleados_organizacion", "rango", parse_integer("tamano_empleados_organizacion") <= 0),
        ("registros_afectados_total", "rango", parse_integer("registros_afectados_total") < 0),
        ("costo_estimado_total", "rango", parse_decimal("costo_estimado_total") < 0),
        ("fecha_deteccion", "orden", parse_date("fecha_deteccion") < parse_date("fecha_ocurrencia")),
    ]
    found = [F.when(test, F.struct(F.lit(c).alias("columna"), F.lit(fault).alias("falta"), F.col(c).alias("valor"))) for c, fault, test in tests]
    return flat.withColumn("faltas", F.array_compact(F.array(*found)))


def check_primary_key(flat: DataFrame) -> DataFrame:
    """Exposure keys (breach, user, data type) that more than one line carries."""
    keys = ["codigo_brecha", "codigo_usuario", "tipo_dato_expuesto"]
    keyed = flat.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull())
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("filas")).where("filas > 1")


def check_unique(flat: DataFrame) -> DataFrame:
    """Pseudonyms and lower-cased hashes claimed by more than one user code."""
    users = flat.where(F.col("codigo_usuario").isNotNull())
    out = None
    for name, value in (("pseudonimo_usuario", F.col("pseudonimo_usuario")), ("email_hash_usuario", F.lower("email_hash_usuario"))):
        claims = users.select(value.alias("valor"), "codigo_usuario").where(F.col("valor").isNotNull()).distinct()
        dup = (
            claims.groupBy("valor")
            .agg(F.count(F.lit(1)).alias("codigos"))
            .where("codigos > 1")
            .select(F.lit(name).alias("restriccion"), "valor", "codigos")
        )
        out = dup if out is None else out.unionByName(dup)
    return out


def check_email_hash(flat: DataFrame) -> DataFrame:
    """Lines whose hash, as given, is not 32 lower-case hexadecimal digits."""
    h = F.col("email_hash_usuario")
    return flat.where(h.isNotNull() & ~is_valid_hash(h)).select("archivo", "linea", "email_hash_usuario")


def conflicting_attributes(flat: DataFrame) -> DataFrame:
    """Natural keys whose lines give more than one attribute combination (NULL is a value)."""
    entities = {
        "organizacion": ("nombre_organizacion", [F.col("sector_organizacion"), F.col("pais_organizacion"), F.col("tamano_empleados_organizacion")]),
        "brecha": (
            "codigo_brecha",
            [
                F.col("nombre_organizacion"),
                F.col("fecha_ocurrencia"),
                F.col("fecha_deteccion"),
                F.col("vector_ataque"),
                label_level("severidad_incidente"),
                F.col("registros_afectados_total"),
                F.col("costo_estimado_total"),
            ],
        ),
        "usuario": (
            "codigo_usuario",
            [
                F.col("pseudonimo_usuario"),
                F.lower("email_hash_usuario"),
                F.col("pais_residencia_usuario"),
                F.col("nombre_organizacion"),
                F.col("fecha_registro_usuario"),
            ],
        ),
    }
    out = None
    for entity, (key, attrs) in entities.items():
        tuples = (
            flat.where(F.col(key).isNotNull())
            .select(F.col(key).alias("clave"), *[a.alias(f"a{i}") for i, a in enumerate(attrs)])
            .distinct()
        )
        found = (
            tuples.groupBy("clave")
            .agg(F.count(F.lit(1)).alias("variantes"))
            .where("variantes > 1")
            .select(F.lit(entity).alias("entidad"), "clave", "variantes")
        )
        out = found if out is None else out.unionByName(found)
    return out


def missing_keys(flat: DataFrame) -> DataFrame:
    """Lines without an organisation name, breach code or user code (strict mode refuses them)."""
    return flat.where(
        F.col("nombre_organizacion").isNull() | F.col("codigo_brecha").isNull() | F.col("codigo_usuario").isNull()
    ).select("archivo", "linea")


def data_type_conflicts(flat: DataFrame) -> DataFrame:
    """Data types whose lines give sensitivity labels of two different levels."""
    from breachlake.operators.normalize import data_type_levels

    return data_type_levels(flat).where("niveles > 1").select("nombre_tipo_dato_expuesto", "niveles")


# --- checks on the model --------------------------------------------------------------------


def check_foreign_key(model: Model, children: Model | None = None) -> DataFrame:
    """Orphans of the nine single-column foreign keys; a NULL reference is an orphan.

    With ``children`` (the rows an append adds), only those rows are checked, against the
    whole model's parents.
    """
    out = None
    for spec in TABLES:
        for fk in spec.foreign_keys:
            if len(fk.columns) != 1:
                continue
            child = (children or model)[spec.name]
            parent = model[fk.parent].select(F.col(fk.parent_columns[0]).alias(fk.columns[0]))
            orphans = child.select(fk.columns[0]).join(parent.distinct(), fk.columns[0], "left_anti")
            row = orphans.agg(F.count(F.lit(1)).alias("huerfanos")).select(
                F.lit(f"{spec.name}.{fk.columns[0]}").alias("restriccion"), "huerfanos"
            )
            out = row if out is None else out.unionByName(row)
    return out


def check_composite_foreign_key(model: Model, children: Model | None = None) -> DataFrame:
    """Exposure rows whose (breach, organisation) or (user, organisation) pair is not stored.

    With ``children``, only the exposures an append adds are checked.
    """
    exposure = (children or model).exposure
    rows = []
    for name, table, id_col in (("brecha", model.breach, "id_brecha_seguridad"), ("usuario", model.user, "id_usuario")):
        pairs = table.select(id_col, "id_organizacion")
        orphans = exposure.select(id_col, "id_organizacion").join(pairs, [id_col, "id_organizacion"], "left_anti")
        rows.append(orphans.agg(F.count(F.lit(1)).alias("huerfanos")).select(F.lit(name).alias("restriccion"), "huerfanos"))
    return rows[0].unionByName(rows[1])


def check_level_range(model: Model) -> DataFrame:
    """Severity and sensitivity rows whose level is NULL or outside 1 to 4."""
    out = None
    for spec in (SPECS["severidad_incidente"], SPECS["categoria_sensibilidad"]):
        id_col, level = spec.columns[0], spec.level_column
        bad = model[spec.name].where(F.col(level).isNull() | ~F.col(level).between(1, 4))
        rows = bad.select(F.lit(spec.name).alias("tabla"), F.col(id_col).cast("smallint").alias("id"), F.col(level).cast("smallint").alias("nivel"))
        out = rows if out is None else out.unionByName(rows)
    return out


def check_measure_bounds(model: Model) -> DataFrame:
    """Organisations with employees at or below 0; breaches with negative records or cost."""
    org = model.organization.where(F.col("tamano_empleado_organizacion") <= 0).select(
        F.lit("organizacion").alias("tabla"),
        F.col("nombre_organizacion").alias("clave"),
        F.lit("tamano_empleado_organizacion").alias("columna"),
        F.col("tamano_empleado_organizacion").cast("string").alias("valor"),
    )
    b = model.breach
    records = b.where(F.col("registros_afectados_total_brecha") < 0).select(
        F.lit("brecha_seguridad").alias("tabla"),
        F.col("codigo_brecha").alias("clave"),
        F.lit("registros_afectados_total_brecha").alias("columna"),
        F.col("registros_afectados_total_brecha").cast("string").alias("valor"),
    )
    cost = b.where(F.col("costo_estimado_total_brecha") < 0).select(
        F.lit("brecha_seguridad").alias("tabla"),
        F.col("codigo_brecha").alias("clave"),
        F.lit("costo_estimado_total_brecha").alias("columna"),
        F.col("costo_estimado_total_brecha").cast("string").alias("valor"),
    )
    return org.unionByName(records).unionByName(cost)


def check_detection_order(model: Model) -> DataFrame:
    """Breaches detected strictly before they occurred."""
    return model.breach.where(F.col("fecha_deteccion_brecha") < F.col("fecha_ocurrencia_brecha")).select(
        "codigo_brecha", "fecha_ocurrencia_brecha", "fecha_deteccion_brecha"
    )


def check_stored_hash(model: Model) -> DataFrame:
    """Stored users whose hash is not 32 lower-case hexadecimal digits."""
    h = F.col("email_hash_usuario")
    return model.user.where(h.isNull() | ~is_valid_hash(h)).select("codigo_usuario", "email_hash_usuario")


def check_notification_order(model: Model) -> DataFrame:
    """Audit: exposures notified strictly before their breach was detected."""
    joined = model.exposure.select("id_brecha_seguridad", "fecha_notificacion_usuario").join(
        model.breach.select("id_brecha_seguridad", "fecha_deteccion_brecha"), "id_brecha_seguridad"
    )
    return joined.agg(
        F.count_if(F.col("fecha_notificacion_usuario") < F.col("fecha_deteccion_brecha")).cast("bigint").alias(
            "notificaciones_antes_de_deteccion"
        )
    )


def check_same_organization(model: Model) -> DataFrame:
    """Audit: exposures whose user's organisation differs from the breach's."""
    joined = (
        model.exposure.select("id_brecha_seguridad", "id_usuario")
        .join(model.user.select("id_usuario", F.col("id_organizacion").alias("_u")), "id_usuario")
        .join(model.breach.select("id_brecha_seguridad", F.col("id_organizacion").alias("_b")), "id_brecha_seguridad")
    )
    return joined.agg(F.count_if(F.col("_u") != F.col("_b")).cast("bigint").alias("filas_con_organizacion_distinta"))


def check_breach_has_exposure(model: Model) -> DataFrame:
    """Audit: stored breaches without any exposure."""
    lonely = model.breach.select("id_brecha_seguridad").join(
        model.exposure.select("id_brecha_seguridad"), "id_brecha_seguridad", "left_anti"
    )
    return lonely.agg(F.count(F.lit(1)).alias("brechas_sin_exposicion"))


def check_user_has_exposure(model: Model) -> DataFrame:
    """Audit: stored users without any exposure."""
    lonely = model.user.select("id_usuario").join(model.exposure.select("id_usuario"), "id_usuario", "left_anti")
    return lonely.agg(F.count(F.lit(1)).alias("usuarios_sin_exposicion"))


def check_row_counts(model: Model, flat: DataFrame | None = None, expected: dict[str, int] | None = None) -> DataFrame:
    """Audit: rows per model table next to an expected count (NULL when none is given).

    With the staged extract, a first row ``sabana`` gives its line count.
    """
    expected = expected or {}
    rows = []
    if flat is not None:
        rows.append(("sabana", flat))
    rows += [(spec.name, model[spec.name]) for spec in TABLES]
    out = None
    for name, df in rows:
        row = df.agg(F.count(F.lit(1)).alias("registros")).select(
            F.lit(name).alias("tabla"),
            "registros",
            F.lit(expected.get(name)).cast("int").alias("esperado"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def duplicate_keys(df: DataFrame, cols: tuple[str, ...], touching: DataFrame | None = None) -> DataFrame:
    """Values of ``cols`` held by more than one row (primary and unique keys).

    With ``touching`` (rows an append adds), only values those rows hold are counted: the
    stored rows are semi-joined to the added values first, so an append checks its keys
    without regrouping the whole table.
    """
    keys = df.select(*cols)
    if touching is not None:
        keys = keys.join(touching.select(*cols).distinct(), list(cols), "left_semi")
    return keys.groupBy(*cols).agg(F.count(F.lit(1)).alias("filas")).where("filas > 1")


def model_not_null(model: Model) -> DataFrame:
    """Per table and column: NULL count; every model column is declared NOT NULL."""
    out = None
    for spec in TABLES:
        t = model[spec.name]
        agg = t.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.columns])
        rows = agg.select(_rows([(c, F.col(c)) for c in spec.columns], "columna", "nulos", "bigint")).select(
            F.lit(spec.name).alias("tabla"), "_r.*"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


# --- reference SQL ---------------------------------------------------------------------------
# The checks stated in plain SQL (DuckDB dialect) over a view ``sabana``, or over the lenient
# model's common table expressions; tests compare the Spark checks with them.

_NULLS = " UNION ALL ".join(f"SELECT '{c}' AS columna, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulos FROM sabana" for c in FLAT_COLUMNS)
CHECK_NOT_NULL_SQL = _NULLS

CHECK_MAX_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS columna, {w}::INTEGER AS ancho, count(*) FILTER (WHERE length({c}) > {w})::BIGINT AS excedidos FROM sabana"
    for c, w in MAX_LENGTHS.items()
)

_INT = "'-?[0-9]+'"
_DEC = "'-?[0-9]+(\\.[0-9]+)?'"
_DATE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
CAST_FAILURES_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS columna, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_full_match({c}, {_INT}) AND TRY_CAST({c} AS INTEGER) IS NOT NULL))::BIGINT AS fallos FROM sabana" for c in INTEGER_COLUMNS]
    + [f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_full_match({c}, {_DEC}) AND TRY_CAST({c} AS DECIMAL(15,2)) IS NOT NULL))::BIGINT FROM sabana" for c in DECIMAL_COLUMNS]
    + [f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_full_match({c}, {_DATE}) AND TRY_CAST({c} AS DATE) IS NOT NULL))::BIGINT FROM sabana" for c in DATE_COLUMNS]
)

CHECK_LABEL_DOMAIN_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS columna,
       (SELECT string_agg(v, ', ' ORDER BY v) FROM (SELECT DISTINCT {c} AS v FROM sabana
         WHERE {c} IS NOT NULL AND {c} NOT IN ('Baja', 'Media', 'Alta', 'Critica', 'Crítica'))) AS etiquetas"""
    for c in ("severidad_incidente", "categoria_sensibilidad_dato")
)

CHECK_PRIMARY_KEY_SQL = """
SELECT codigo_brecha, codigo_usuario, tipo_dato_expuesto, count(*)::BIGINT AS filas FROM sabana
WHERE codigo_brecha IS NOT NULL AND codigo_usuario IS NOT NULL AND tipo_dato_expuesto IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CHECK_UNIQUE_SQL = """
SELECT 'pseudonimo_usuario' AS restriccion, pseudonimo_usuario AS valor, count(DISTINCT codigo_usuario)::BIGINT AS codigos
FROM sabana WHERE codigo_usuario IS NOT NULL AND pseudonimo_usuario IS NOT NULL GROUP BY 2 HAVING count(DISTINCT codigo_usuario) > 1
UNION ALL
SELECT 'email_hash_usuario', lower(email_hash_usuario), count(DISTINCT codigo_usuario)::BIGINT
FROM sabana WHERE codigo_usuario IS NOT NULL AND email_hash_usuario IS NOT NULL GROUP BY 2 HAVING count(DISTINCT codigo_usuario) > 1
"""

CHECK_EMAIL_HASH_SQL = """
SELECT archivo, linea, email_hash_usuario FROM sabana
WHERE email_hash_usuario IS NOT NULL AND NOT regexp_full_match(email_hash_usuario, '[0-9a-f]{32}')
"""

_LEVEL = "CASE severidad_incidente WHEN 'Baja' THEN 1 WHEN 'Media' THEN 2 WHEN 'Alta' THEN 3 WHEN 'Critica' THEN 4 WHEN 'Crítica' THEN 4 END"
CONFLICTING_ATTRIBUTES_SQL = f"""
SELECT 'organizacion' AS entidad, nombre_organizacion AS clave, count(*)::BIGINT AS variantes FROM
  (SELECT DISTINCT nombre_organizacion, sector_organizacion, pais_organizacion, tamano_empleados_organizacion
   FROM sabana WHERE nombre_organizacion IS NOT NULL) GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'brecha', codigo_brecha, count(*)::BIGINT FROM
  (SELECT DISTINCT codigo_brecha, nombre_organizacion, fecha_ocurrencia, fecha_deteccion, vector_ataque, {_LEVEL},
          registros_afectados_total, costo_estimado_total
   FROM sabana WHERE codigo_brecha IS NOT NULL) GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'usuario', codigo_usuario, count(*)::BIGINT FROM
  (SELECT DISTINCT codigo_usuario, pseudonimo_usuario, lower(email_hash_usuario), pais_residencia_usuario,
          nombre_organizacion, fecha_registro_usuario
   FROM sabana WHERE codigo_usuario IS NOT NULL) GROUP BY 2 HAVING count(*) > 1
"""


def _model_sql(select: str) -> str:
    from breachlake.operators.normalize import LENIENT_MODEL_SQL

    return LENIENT_MODEL_SQL + select


CHECK_NOTIFICATION_ORDER_SQL = _model_sql("""
SELECT count(*) FILTER (WHERE e.fecha_notificacion_usuario < b.fecha_deteccion_brecha)::BIGINT AS notificaciones_antes_de_deteccion
FROM brecha_usuario_tipo_dato e JOIN brecha_seguridad b ON b.id_brecha_seguridad = e.id_brecha_seguridad
""")

CHECK_SAME_ORGANIZATION_SQL = _model_sql("""
SELECT count(*) FILTER (WHERE u.id_organizacion <> b.id_organizacion)::BIGINT AS filas_con_organizacion_distinta
FROM brecha_usuario_tipo_dato e JOIN usuario u ON u.id_usuario = e.id_usuario
JOIN brecha_seguridad b ON b.id_brecha_seguridad = e.id_brecha_seguridad
""")

CHECK_BREACH_HAS_EXPOSURE_SQL = _model_sql("""
SELECT count(*)::BIGINT AS brechas_sin_exposicion FROM brecha_seguridad b
WHERE NOT EXISTS (SELECT 1 FROM brecha_usuario_tipo_dato e WHERE e.id_brecha_seguridad = b.id_brecha_seguridad)
""")

CHECK_USER_HAS_EXPOSURE_SQL = _model_sql("""
SELECT count(*)::BIGINT AS usuarios_sin_exposicion FROM usuario u
WHERE NOT EXISTS (SELECT 1 FROM brecha_usuario_tipo_dato e WHERE e.id_usuario = u.id_usuario)
""")

CHECK_DETECTION_ORDER_SQL = _model_sql("""
SELECT codigo_brecha, fecha_ocurrencia_brecha, fecha_deteccion_brecha FROM brecha_seguridad
WHERE fecha_deteccion_brecha < fecha_ocurrencia_brecha
""")

CHECK_FOREIGN_KEY_SQL = _model_sql("""
SELECT 'tipo_dato_expuesto.id_categoria_sensibilidad' AS restriccion, count(*)::BIGINT AS huerfanos FROM tipo_dato_expuesto c
  WHERE NOT EXISTS (SELECT 1 FROM categoria_sensibilidad p WHERE p.id_categoria_sensibilidad = c.id_categoria_sensibilidad)
UNION ALL SELECT 'organizacion.id_sector_economico', count(*) FROM organizacion c
  WHERE NOT EXISTS (SELECT 1 FROM sector_economico p WHERE p.id_sector_economico = c.id_sector_economico)
UNION ALL SELECT 'organizacion.id_pais_organizacion', count(*) FROM organizacion c
  WHERE NOT EXISTS (SELECT 1 FROM pais p WHERE p.id_pais = c.id_pais_organizacion)
UNION ALL SELECT 'brecha_seguridad.id_organizacion', count(*) FROM brecha_seguridad c
  WHERE NOT EXISTS (SELECT 1 FROM organizacion p WHERE p.id_organizacion = c.id_organizacion)
UNION ALL SELECT 'brecha_seguridad.id_vector_ataque', count(*) FROM brecha_seguridad c
  WHERE NOT EXISTS (SELECT 1 FROM vector_ataque p WHERE p.id_vector_ataque = c.id_vector_ataque)
UNION ALL SELECT 'brecha_seguridad.id_severidad_incidente', count(*) FROM brecha_seguridad c
  WHERE NOT EXISTS (SELECT 1 FROM severidad_incidente p WHERE p.id_severidad_incidente = c.id_severidad_incidente)
UNION ALL SELECT 'usuario.id_pais_residencia_usuario', count(*) FROM usuario c
  WHERE NOT EXISTS (SELECT 1 FROM pais p WHERE p.id_pais = c.id_pais_residencia_usuario)
UNION ALL SELECT 'usuario.id_organizacion', count(*) FROM usuario c
  WHERE NOT EXISTS (SELECT 1 FROM organizacion p WHERE p.id_organizacion = c.id_organizacion)
UNION ALL SELECT 'brecha_usuario_tipo_dato.id_tipo_dato_expuesto', count(*) FROM brecha_usuario_tipo_dato c
  WHERE NOT EXISTS (SELECT 1 FROM tipo_dato_expuesto p WHERE p.id_tipo_dato_expuesto = c.id_tipo_dato_expuesto)
""")

CHECK_COMPOSITE_FOREIGN_KEY_SQL = _model_sql("""
SELECT 'brecha' AS restriccion, count(*)::BIGINT AS huerfanos FROM brecha_usuario_tipo_dato e
  WHERE NOT EXISTS (SELECT 1 FROM brecha_seguridad b WHERE b.id_brecha_seguridad = e.id_brecha_seguridad
                    AND b.id_organizacion = e.id_organizacion)
UNION ALL SELECT 'usuario', count(*) FROM brecha_usuario_tipo_dato e
  WHERE NOT EXISTS (SELECT 1 FROM usuario u WHERE u.id_usuario = e.id_usuario AND u.id_organizacion = e.id_organizacion)
""")

CHECK_LEVEL_RANGE_SQL = _model_sql("""
SELECT 'severidad_incidente' AS tabla, id_severidad_incidente AS id, nivel_severidad_incidente AS nivel FROM severidad_incidente
  WHERE nivel_severidad_incidente IS NULL OR nivel_severidad_incidente NOT BETWEEN 1 AND 4
UNION ALL SELECT 'categoria_sensibilidad', id_categoria_sensibilidad, nivel_categoria_sensibilidad FROM categoria_sensibilidad
  WHERE nivel_categoria_sensibilidad IS NULL OR nivel_categoria_sensibilidad NOT BETWEEN 1 AND 4
""")

CHECK_MEASURE_BOUNDS_SQL = _model_sql("""
SELECT 'organizacion' AS tabla, nombre_organizacion AS clave, 'tamano_empleado_organizacion' AS columna,
       CAST(tamano_empleado_organizacion AS VARCHAR) AS valor FROM organizacion WHERE tamano_empleado_organizacion <= 0
UNION ALL SELECT 'brecha_seguridad', codigo_brecha, 'registros_afectados_total_brecha', CAST(registros_afectados_total_brecha AS VARCHAR)
  FROM brecha_seguridad WHERE registros_afectados_total_brecha < 0
UNION ALL SELECT 'brecha_seguridad', codigo_brecha, 'costo_estimado_total_brecha', CAST(costo_estimado_total_brecha AS VARCHAR)
  FROM brecha_seguridad WHERE costo_estimado_total_brecha < 0
""")

CHECK_ROW_COUNTS_SQL = _model_sql("""
SELECT 'sabana' AS tabla, count(*)::BIGINT AS registros, CAST(NULL AS INTEGER) AS esperado FROM sabana
UNION ALL SELECT 'sector_economico', count(*), NULL FROM sector_economico
UNION ALL SELECT 'pais', count(*), NULL FROM pais
UNION ALL SELECT 'vector_ataque', count(*), NULL FROM vector_ataque
UNION ALL SELECT 'severidad_incidente', count(*), NULL FROM severidad_incidente
UNION ALL SELECT 'categoria_sensibilidad', count(*), NULL FROM categoria_sensibilidad
UNION ALL SELECT 'tipo_dato_expuesto', count(*), NULL FROM tipo_dato_expuesto
UNION ALL SELECT 'organizacion', count(*), NULL FROM organizacion
UNION ALL SELECT 'brecha_seguridad', count(*), NULL FROM brecha_seguridad
UNION ALL SELECT 'usuario', count(*), NULL FROM usuario
UNION ALL SELECT 'brecha_usuario_tipo_dato', count(*), NULL FROM brecha_usuario_tipo_dato
""")
