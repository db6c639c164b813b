"""Reports, per-breach measures and readable views over the model.

Catalogues (``smallint`` ids, at most 32,767 rows) are broadcast by hint. Entities and the
exposure table are never broadcast by hint; adaptive execution picks broadcast or sort-merge
from their measured size, and splits skewed join partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breachlake.functions import concat_ifnull, date_minus_year, days_between, default_current_date
from breachlake.operators.normalize import LENIENT_MODEL_SQL
from breachlake.schema import BREACH, CRITICAL_LEVEL, FLAT_COLUMNS, USER, Model

REFUSAL_PREFIX = "No existe un usuario con código "
REFUSAL_EMPTY = "(vacío)"


def critical_types(model: Model) -> DataFrame:
    """Ids of the data types whose sensitivity is critical (level 4)."""
    return model.data_type.join(
        F.broadcast(model.sensitivity.where(F.col("nivel_categoria_sensibilidad") == CRITICAL_LEVEL)),
        "id_categoria_sensibilidad",
    ).select("id_tipo_dato_expuesto")


def _type_levels(model: Model) -> DataFrame:
    return model.data_type.join(F.broadcast(model.sensitivity), "id_categoria_sensibilidad").select(
        "id_tipo_dato_expuesto", "nombre_tipo_dato_expuesto", "nombre_categoria_sensibilidad", "nivel_categoria_sensibilidad"
    )


def users_per_breach(exposure: DataFrame) -> DataFrame:
    """Distinct users of each breach that has exposures.

    Distinct (breach, user) pairs come first, so the rows of a breach that holds a large share
    of the table are spread over tasks.
    """
    pairs = exposure.select("id_brecha_seguridad", "id_usuario").distinct()
    return pairs.groupBy("id_brecha_seguridad").agg(F.count(F.lit(1)).alias("usuarios_afectados"))


def breaches_with_critical_data(model: Model) -> DataFrame:
    """Ids of the breaches that exposed a critical data type.

    Only exposures of critical types are read, which a copy split by data type keeps in folders
    of their own.
    """
    critical = model.exposure.join(F.broadcast(critical_types(model)), "id_tipo_dato_expuesto", "left_semi")
    return critical.select("id_brecha_seguridad").distinct()


def breach_exposure_measures(model: Model) -> DataFrame:
    """Per breach id with exposures: distinct users and whether a critical type was exposed."""
    critical = breaches_with_critical_data(model).withColumn("_critico", F.lit(True))
    return users_per_breach(model.exposure).join(critical, "id_brecha_seguridad", "left").select(
        "id_brecha_seguridad", "usuarios_afectados", F.coalesce("_critico", F.lit(False)).alias("expuso_dato_critico")
    )


def critical_breaches(model: Model, as_of: _dt.date | str | None = None) -> DataFrame:
    """High or critical breaches detected in the year up to ``as_of`` that exposed critical data.

    ``usuarios_afectados`` counts every user of the breach, not only those whose critical data
    leaked. Ordered by users descending, then breach code.
    """
    end = default_current_date(as_of)
    start, end = model.breach.sparkSession.sql("SELECT 1").select(date_minus_year(end), end).first()
    severe = model.severity.where(F.col("nivel_severidad_incidente") >= 3).select("id_severidad_incidente")
    candidates = (
        model.rows_between(BREACH.name, start, end)
        .join(F.broadcast(severe), "id_severidad_incidente", "left_semi")
        .select("id_brecha_seguridad", "codigo_brecha", "id_organizacion", "id_vector_ataque", "fecha_deteccion_brecha")
    )
    return (
        candidates.join(breaches_with_critical_data(model), "id_brecha_seguridad", "left_semi")
        .join(users_per_breach(model.exposure), "id_brecha_seguridad")
        .join(model.organization.select("id_organizacion", "nombre_organizacion"), "id_organizacion")
        .join(F.broadcast(model.vector), "id_vector_ataque")
        .select(
            "nombre_organizacion",
            "codigo_brecha",
            "fecha_deteccion_brecha",
            "nombre_vector_ataque",
            F.col("usuarios_afectados").cast("bigint").alias("usuarios_afectados"),
        )
        .orderBy(F.desc("usuarios_afectados"), F.asc("codigo_brecha"))
    )


def _describe_exposures(exposure: DataFrame, model: Model, breach: DataFrame | None = None) -> DataFrame:
    """Exposure rows with breach code, organisation name, data type and sensitivity names."""
    breach = breach if breach is not None else model.breach
    return (
        exposure.join(breach.select("id_brecha_seguridad", "codigo_brecha", "fecha_deteccion_brecha"), "id_brecha_seguridad")
        .join(model.organization.select("id_organizacion", "nombre_organizacion"), "id_organizacion")
        .join(F.broadcast(_type_levels(model)), "id_tipo_dato_expuesto")
    )


HISTORY_COLUMNS = [
    "codigo_brecha",
    "nombre_tipo_dato_expuesto",
    "nombre_categoria_sensibilidad",
    "nombre_organizacion",
    "fecha_notificacion_usuario",
]


def user_id(model: Model, code: str | None) -> int | None:
    """Resolves a user code to its id (codes are unique, so at most one row reaches the driver)."""
    if code is None:
        return None
    rows = model.rows_between(USER.name, code, code).select("id_usuario").limit(1).collect()
    return rows[0][0] if rows else None


def user_history(model: Model, code: str | None) -> DataFrame:
    """One user's exposures: breach, data type, sensitivity, organisation and notification date.

    The code is matched exactly and resolved to the user id first, so that only the part of the
    stored exposures that can hold this user is read. An unknown or NULL code gives zero rows
    (``user_lookup_status`` says why).
    """
    return (
        _describe_exposures(model.exposures_of(user_id(model, code)), model)
        .select(*HISTORY_COLUMNS)
        .orderBy("fecha_notificacion_usuario", "codigo_brecha", "nombre_tipo_dato_expuesto")
    )


def user_lookup_status(model: Model, requests: DataFrame) -> DataFrame:
    """Per request: whether its code names a stored user, and the refusal message if not."""
    users = model.user.select("codigo_usuario", F.lit(True).alias("_found"))
    found = F.coalesce(F.col("_found"), F.lit(False))
    return requests.select("id_solicitud", "codigo_usuario").join(users, "codigo_usuario", "left").select(
        "id_solicitud",
        "codigo_usuario",
        found.alias("encontrado"),
        F.when(~found, concat_ifnull(REFUSAL_PREFIX, F.col("codigo_usuario"), REFUSAL_EMPTY)).alias("mensaje"),
    )


def access_request_histories(model: Model, requests: DataFrame) -> DataFrame:
    """Every valid request's exposure history, tagged with the request id.

    The requested users are found first, so that only the folders of the copy by user that can hold
    them are read.
    """
    matched = requests.select("id_solicitud", "codigo_usuario").join(
        model.user.select("codigo_usuario", "id_usuario"), "codigo_usuario"
    )
    exposure = model.exposures_of_users(matched).join(matched, "id_usuario")
    return _describe_exposures(exposure, model).select("id_solicitud", "codigo_usuario", *HISTORY_COLUMNS)


def request_match_ci_ai(model: Model, requests: DataFrame) -> DataFrame:
    """Requests matched to stored codes ignoring case and accents; spaces still count."""
    collation = "UNICODE_CI_AI"
    req = requests.where(F.col("codigo_usuario").isNotNull() & (F.col("codigo_usuario") != "")).select(
        "id_solicitud", "codigo_usuario", F.collate("codigo_usuario", collation).alias("_k")
    )
    users = model.user.select(F.col("codigo_usuario").alias("codigo_encontrado")).select(
        "codigo_encontrado", F.collate("codigo_encontrado", collation).alias("_k")
    )
    return req.join(users, "_k").select("id_solicitud", "codigo_usuario", "codigo_encontrado")


def days_to_detection(model: Model) -> DataFrame:
    """Per breach: days from occurrence to detection."""
    return model.breach.select(
        "codigo_brecha", days_between("fecha_ocurrencia_brecha", "fecha_deteccion_brecha").alias("dias_hasta_deteccion")
    )


def breach_metrics(model: Model, code: str | None = None) -> DataFrame:
    """Per breach: days to detection, distinct affected users and the critical-data flag.

    A breach without exposures has 0 users and no critical data. With ``code``, only that
    breach (zero rows if unknown).
    """
    breach = model.breach
    if code is not None:
        breach = breach.where(F.col("codigo_brecha") == F.lit(code))
        exposure = model.exposure.join(breach.select("id_brecha_seguridad"), "id_brecha_seguridad", "left_semi")
        model = model.with_table("brecha_usuario_tipo_dato", exposure)
    measures = breach_exposure_measures(model)
    return breach.join(measures, "id_brecha_seguridad", "left").select(
        "codigo_brecha",
        days_between("fecha_ocurrencia_brecha", "fecha_deteccion_brecha").alias("dias_hasta_deteccion"),
        F.coalesce(F.col("usuarios_afectados"), F.lit(0)).cast("int").alias("usuarios_afectados"),
        F.coalesce(F.col("expuso_dato_critico"), F.lit(False)).alias("expuso_dato_critico"),
    )


def affected_users(model: Model) -> DataFrame:
    """Per breach: distinct users with an exposure in it (0 when none)."""
    users = F.coalesce("usuarios_afectados", F.lit(0)).cast("int").alias("usuarios_afectados")
    return model.breach.join(users_per_breach(model.exposure), "id_brecha_seguridad", "left").select("codigo_brecha", users)


def exposed_critical_data(model: Model) -> DataFrame:
    """Per breach: whether any exposure has a critical data type."""
    critical = breaches_with_critical_data(model).withColumn("_critico", F.lit(True))
    return model.breach.join(critical, "id_brecha_seguridad", "left").select(
        "codigo_brecha", F.coalesce("_critico", F.lit(False)).alias("expuso_dato_critico")
    )


EXPOSURE_DETAIL_COLUMNS = [
    "codigo_usuario",
    "pseudonimo_usuario",
    "codigo_brecha",
    "nombre_organizacion",
    "nombre_tipo_dato_expuesto",
    "nombre_categoria_sensibilidad",
    "nivel_categoria_sensibilidad",
    "fecha_deteccion_brecha",
    "fecha_notificacion_usuario",
]


def exposure_detail(model: Model, users: DataFrame | None = None, breach: DataFrame | None = None) -> DataFrame:
    """One readable row per exposure (the ``v_exposicion_detalle`` view)."""
    users = users if users is not None else model.user
    exposure = model.exposure.join(users.select("id_usuario", "codigo_usuario", "pseudonimo_usuario"), "id_usuario")
    return _describe_exposures(exposure, model, breach).select(*EXPOSURE_DETAIL_COLUMNS)


def user_exposure_detail(model: Model, code: str | None) -> DataFrame:
    """The exposure view restricted to one user code, compared exactly."""
    uid = user_id(model, code)
    users = model.user.where(F.col("id_usuario") == F.lit(uid).cast("bigint"))
    return exposure_detail(model.with_table("brecha_usuario_tipo_dato", model.exposures_of(uid)), users)


BREACH_DETAIL_COLUMNS = [
    "id_brecha_seguridad",
    "codigo_brecha",
    "nombre_organizacion",
    "nombre_sector_economico",
    "pais_organizacion",
    "nombre_vector_ataque",
    "nombre_severidad_incidente",
    "nivel_severidad_incidente",
    "fecha_ocurrencia_brecha",
    "fecha_deteccion_brecha",
    "dias_hasta_deteccion",
    "registros_afectados_total_brecha",
    "costo_estimado_total_brecha",
]


def breach_detail(model: Model, breach: DataFrame | None = None) -> DataFrame:
    """One readable row per breach (the ``v_brecha_detalle`` view); records and cost as stored."""
    breach = breach if breach is not None else model.breach
    org = (
        model.organization.join(F.broadcast(model.sector), "id_sector_economico")
        .join(F.broadcast(model.country.withColumnRenamed("id_pais", "id_pais_organizacion")), "id_pais_organizacion")
        .select("id_organizacion", "nombre_organizacion", "nombre_sector_economico", F.col("nombre_pais").alias("pais_organizacion"))
    )
    return (
        breach.join(org, "id_organizacion")
        .join(F.broadcast(model.vector), "id_vector_ataque")
        .join(F.broadcast(model.severity), "id_severidad_incidente")
        .withColumn("dias_hasta_deteccion", days_between("fecha_ocurrencia_brecha", "fecha_deteccion_brecha"))
        .select(*BREACH_DETAIL_COLUMNS)
    )


def slowest_detections(model: Model, k: int = 10) -> DataFrame:
    """The ``k`` breaches that took longest to detect, with their descriptions.

    The top ``k`` by days is taken from the breach table alone (a distributed top-k), and only
    those rows are described.
    """
    days = days_between("fecha_ocurrencia_brecha", "fecha_deteccion_brecha")
    top = model.breach.withColumn("_days", days).orderBy(F.desc("_days"), F.asc("codigo_brecha")).limit(k).drop("_days")
    return breach_detail(model, top).orderBy(F.desc("dias_hasta_deteccion"), F.asc("codigo_brecha"))


FLAT_SAMPLE_COLUMNS = [
    "nombre_organizacion",
    "codigo_brecha",
    "fecha_deteccion_brecha",
    "codigo_usuario",
    "nombre_tipo_dato_expuesto",
    "nombre_categoria_sensibilidad",
    "fecha_notificacion_usuario",
]


def flat_sample(model: Model, n: int = 20) -> DataFrame:
    """The first ``n`` exposures by breach code and user code, as seven flat columns.

    Those rows can only come from the ``n`` smallest breach codes that have exposures, so those
    breaches are picked first (a distributed top-k over breach codes, ``n`` rows, broadcast) and
    only their exposures are joined and ordered.
    """
    with_exposures = model.breach.join(
        model.exposure.select("id_brecha_seguridad").distinct(), "id_brecha_seguridad", "left_semi"
    )
    first = with_exposures.select("id_brecha_seguridad", "codigo_brecha").orderBy("codigo_brecha").limit(n)
    chosen = F.broadcast(first.select("id_brecha_seguridad"))
    exposure = model.exposure.join(chosen, "id_brecha_seguridad", "left_semi")
    breach = model.breach.join(chosen, "id_brecha_seguridad", "left_semi")
    described = _describe_exposures(exposure, model, breach).join(
        model.user.select("id_usuario", "codigo_usuario"), "id_usuario"
    )
    return described.select(*FLAT_SAMPLE_COLUMNS).orderBy("codigo_brecha", "codigo_usuario", "nombre_tipo_dato_expuesto").limit(n)


def breaches_per_user_list(model: Model) -> DataFrame:
    """Per user: the distinct codes of the breaches that exposed them, sorted, comma-joined."""
    pairs = (
        model.exposure.select("id_usuario", "id_brecha_seguridad")
        .distinct()
        .join(model.breach.select("id_brecha_seguridad", "codigo_brecha"), "id_brecha_seguridad")
    )
    lists = pairs.groupBy("id_usuario").agg(F.array_join(F.array_sort(F.collect_list("codigo_brecha")), ",").alias("brechas"))
    return model.user.select("id_usuario", "codigo_usuario").join(lists, "id_usuario", "left").select("codigo_usuario", "brechas")


def exposure_volume_by_organization(model: Model) -> DataFrame:
    """Per organisation (zeros for one without exposures): breaches with exposures, distinct affected users, and exposures per
    sensitivity level (``exposiciones_nivel_1`` to ``_4``), to rank organisations by exposure.

    The exposure rows are aggregated by organisation id with partial aggregation, so a large
    organisation combines map-side; distinct counts are exact.
    """
    levels = F.broadcast(_type_levels(model).select("id_tipo_dato_expuesto", "nivel_categoria_sensibilidad"))
    per_org = (
        model.exposure.join(levels, "id_tipo_dato_expuesto")
        .groupBy("id_organizacion")
        .agg(
            F.count_distinct("id_brecha_seguridad").cast("bigint").alias("brechas"),
            F.count_distinct("id_usuario").cast("bigint").alias("usuarios_afectados"),
            *[
                F.count_if(F.col("nivel_categoria_sensibilidad") == lv).cast("bigint").alias(f"exposiciones_nivel_{lv}")
                for lv in (1, 2, 3, 4)
            ],
        )
    )
    return (
        model.organization.select("id_organizacion", "nombre_organizacion")
        .join(per_org, "id_organizacion", "left")
        .drop("id_organizacion")
        .na.fill(0)
    )


def notification_lag_distribution(model: Model, deadline: int = 30) -> DataFrame:
    """Per breach severity: days from a breach's detection to each user's notification.

    Lags are negative where the user was notified first; ``tardias`` counts those above
    ``deadline`` days. Percentiles are exact: exposures are counted per severity and lag first,
    and only those counts are ordered. A severity without exposures has zero counts.
    """
    lag = days_between("fecha_deteccion_brecha", "fecha_notificacion_usuario")
    lags = (
        model.exposure.select("id_brecha_seguridad", "fecha_notificacion_usuario")
        .join(model.breach.select("id_brecha_seguridad", "id_severidad_incidente", "fecha_deteccion_brecha"), "id_brecha_seguridad")
        .groupBy("id_severidad_incidente", lag.alias("dias"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    severity = Window.partitionBy("id_severidad_incidente")
    ranked = lags.select("*", F.sum("n").over(severity.orderBy("dias")).alias("hasta"), F.sum("n").over(severity).alias("todas"))

    def percentile(share: int) -> F.Column:
        return F.min(F.when(100 * F.col("hasta") >= share * F.col("todas"), F.col("dias"))).alias(f"dias_p{share}")

    def count(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    measured = ranked.groupBy("id_severidad_incidente").agg(
        F.sum("n").alias("exposiciones"),
        count(F.col("dias") < 0).alias("antes_de_deteccion"),
        count(F.col("dias") > deadline).alias("tardias"),
        F.min("dias").alias("dias_minimo"),
        *(percentile(share) for share in (50, 90, 99)),
        F.max("dias").alias("dias_maximo"),
        (F.sum(F.col("dias") * F.col("n")) / F.sum("n")).alias("dias_medio"),
    )
    return (
        model.severity.select("id_severidad_incidente", "nivel_severidad_incidente", "nombre_severidad_incidente")
        .join(measured, "id_severidad_incidente", "left")
        .drop("id_severidad_incidente")
        .na.fill(0, ["exposiciones", "antes_de_deteccion", "tardias"])
    )


def detection_delay_by_sector_year(model: Model) -> DataFrame:
    """Per economic sector and detection year: breaches, mean days to detection, and the
    approximate median and 90th percentile (bounded-memory quantile sketches, 1% accuracy)."""
    days = days_between("fecha_ocurrencia_brecha", "fecha_deteccion_brecha")
    sector_of = model.organization.select("id_organizacion", "id_sector_economico").join(
        F.broadcast(model.sector), "id_sector_economico"
    )
    return (
        model.breach.select("id_organizacion", F.year("fecha_deteccion_brecha").alias("anio_deteccion"), days.alias("_d"))
        .join(sector_of, "id_organizacion")
        .groupBy("nombre_sector_economico", "anio_deteccion")
        .agg(
            F.count(F.lit(1)).alias("brechas"),
            F.avg("_d").alias("dias_promedio"),
            F.percentile_approx("_d", 0.5, 100).alias("dias_mediana"),
            F.percentile_approx("_d", 0.9, 100).alias("dias_p90"),
        )
    )


def breach_impact_cube(model: Model) -> DataFrame:
    """Breaches, distinct affected users, records and estimated cost for every combination of
    economic sector, attack vector and severity level, with all subtotals (null: any).

    Breach measures and distinct users are separate rows of one input, so each breach counts
    once whatever its number of exposures.
    """
    breach = breach_detail(model).select(
        "id_brecha_seguridad",
        "nombre_sector_economico",
        "nombre_vector_ataque",
        "nivel_severidad_incidente",
        F.lit(1).alias("n"),
        F.col("registros_afectados_total_brecha").alias("registros"),
        F.col("costo_estimado_total_brecha").alias("costo"),
    )
    groups = ["nombre_sector_economico", "nombre_vector_ataque", "nivel_severidad_incidente"]
    users = model.exposure.select("id_brecha_seguridad", "id_usuario").join(breach.select("id_brecha_seguridad", *groups), "id_brecha_seguridad")
    rows = breach.drop("id_brecha_seguridad").unionByName(users.select(*groups, "id_usuario").distinct(), allowMissingColumns=True)
    return rows.cube(*groups).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("brechas"),
        F.count_distinct("id_usuario").alias("usuarios_afectados"),
        F.sum("registros").cast("bigint").alias("registros_afectados"),
        F.sum("costo").cast("decimal(25,2)").alias("costo_estimado"),
    ).where("brechas > 0")


def delivery_impact(before: Model, after: Model) -> DataFrame:
    """Breaches with more exposures in ``after`` than in ``before``, an earlier version of the same model.

    Stored rows never change between the two, so the added exposures are those that only ``after`` has,
    and only the breaches they belong to are measured.
    """
    key = ["id_brecha_seguridad", "id_usuario", "id_tipo_dato_expuesto"]
    added = after.exposure.select(key).join(before.exposure.select(key), key, "left_anti")
    grown = added.groupBy("id_brecha_seguridad").agg(F.count(F.lit(1)).alias("exposiciones_nuevas"))

    def measures(model: Model, when: str) -> DataFrame:
        touched = model.exposure.join(grown.select("id_brecha_seguridad"), "id_brecha_seguridad", "left_semi")
        found = breach_exposure_measures(model.with_table("brecha_usuario_tipo_dato", touched))
        return found.select("id_brecha_seguridad", F.col("usuarios_afectados").alias(f"usuarios_{when}"), F.col("expuso_dato_critico").alias(f"dato_critico_{when}"))

    known = before.breach.select("id_brecha_seguridad", F.lit(False).alias("nueva"))
    return (
        grown.join(after.breach.select("id_brecha_seguridad", "codigo_brecha"), "id_brecha_seguridad")
        .join(known, "id_brecha_seguridad", "left")
        .join(measures(before, "antes"), "id_brecha_seguridad", "left")
        .join(measures(after, "despues"), "id_brecha_seguridad")
        .select(
            "codigo_brecha",
            F.coalesce("nueva", F.lit(True)).alias("nueva"),
            "exposiciones_nuevas",
            F.coalesce("usuarios_antes", F.lit(0)).cast("bigint").alias("usuarios_antes"),
            "usuarios_despues",
            F.coalesce("dato_critico_antes", F.lit(False)).alias("dato_critico_antes"),
            "dato_critico_despues",
        )
    )


def data_types_exposed_together(model: Model) -> DataFrame:
    """Per pair of data types: users for whom both leaked, and users for whom one breach leaked both.

    A user's types are gathered first; the type catalogue bounds their number.
    """
    names = F.broadcast(model.data_type.select("id_tipo_dato_expuesto", "nombre_tipo_dato_expuesto"))
    leaked = model.exposure.select("id_usuario", "id_brecha_seguridad", "id_tipo_dato_expuesto").join(names, "id_tipo_dato_expuesto")

    def pairs(*keys: str) -> DataFrame:
        sets = leaked.groupBy(*keys).agg(F.array_sort(F.collect_set("nombre_tipo_dato_expuesto")).alias("tipos"))
        later = F.transform("tipos", lambda a, i: F.transform(F.filter("tipos", lambda b: b > a), lambda b: F.struct(a.alias("tipo_a"), b.alias("tipo_b"))))
        return sets.select("id_usuario", F.inline(F.flatten(later)))

    together = pairs("id_usuario").groupBy("tipo_a", "tipo_b").agg(F.count(F.lit(1)).alias("usuarios"))
    at_once = pairs("id_usuario", "id_brecha_seguridad").distinct().groupBy("tipo_a", "tipo_b").agg(F.count(F.lit(1)).alias("usuarios_misma_brecha"))
    return together.join(at_once, ["tipo_a", "tipo_b"], "left").na.fill(0, ["usuarios_misma_brecha"])


def new_and_repeat_victims(model: Model) -> DataFrame:
    """Per month of detection: exposed users, new and repeated ones, and all exposed so far.

    Every month from the first to the last with an exposure has a row.
    """
    month = F.trunc("fecha_deteccion_brecha", "month").alias("mes")
    exposed = model.exposure.select("id_usuario", "id_brecha_seguridad").join(model.breach.select("id_brecha_seguridad", month), "id_brecha_seguridad").select("id_usuario", "mes").distinct()
    first = F.min("mes").over(Window.partitionBy("id_usuario"))
    counts = exposed.select("mes", (first == F.col("mes")).alias("nuevo")).groupBy("mes").agg(F.count(F.lit(1)).alias("usuarios"), F.count_if("nuevo").alias("usuarios_nuevos"))
    span = counts.agg(F.min("mes").alias("desde"), F.max("mes").alias("hasta")).where("desde IS NOT NULL")
    months = span.select(F.explode(F.sequence("desde", "hasta", F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    rows = months.join(counts, "mes", "left").na.fill(0)
    so_far = F.sum("usuarios_nuevos").over(Window.orderBy("mes"))
    return rows.select("mes", "usuarios", "usuarios_nuevos", (F.col("usuarios") - F.col("usuarios_nuevos")).alias("usuarios_repetidos"), so_far.alias("usuarios_acumulados"))


def repeated_attacks(model: Model) -> DataFrame:
    """Breaches that struck an organisation through a vector it had already detected before.

    A breach's forerunners have its organisation and vector and were detected on a day before it
    occurred. ``previas`` counts them; ``codigo_brecha_anterior`` is the one detected last, by code where
    several were, and ``dias_transcurridos`` the days since then.

    Breaches are first combined by day, so the running counts of an organisation and vector pass over
    one row per calendar day, however many breaches they have.
    """
    attack = ["id_organizacion", "id_vector_ataque"]
    events = F.array(
        F.struct(F.col("fecha_ocurrencia_brecha").alias("dia"), F.lit(None).cast("string").alias("detectada")),
        F.struct(F.col("fecha_deteccion_brecha").alias("dia"), F.col("codigo_brecha").alias("detectada")),
    )
    days = model.breach.select(*attack, F.inline(events)).groupBy(*attack, "dia").agg(F.count("detectada").alias("n"), F.max("detectada").alias("ultima"))
    before = Window.partitionBy(*attack).orderBy("dia").rowsBetween(Window.unboundedPreceding, -1)
    detection = F.when(F.col("n") > 0, F.struct(F.col("dia").alias("fecha"), F.col("ultima").alias("codigo")))
    forerunners = days.select(
        *attack,
        F.col("dia").alias("fecha_ocurrencia_brecha"),
        F.sum("n").over(before).alias("previas"),
        F.last(detection, ignorenulls=True).over(before).alias("anterior"),
    ).where("previas > 0")
    return (
        model.breach.select(*attack, "codigo_brecha", "fecha_ocurrencia_brecha")
        .join(forerunners, [*attack, "fecha_ocurrencia_brecha"])
        .join(model.organization.select("id_organizacion", "nombre_organizacion"), "id_organizacion")
        .join(F.broadcast(model.vector), "id_vector_ataque")
        .select(
            "codigo_brecha",
            "nombre_organizacion",
            "nombre_vector_ataque",
            "fecha_ocurrencia_brecha",
            "previas",
            F.col("anterior.codigo").alias("codigo_brecha_anterior"),
            F.date_diff("fecha_ocurrencia_brecha", "anterior.fecha").alias("dias_transcurridos"),
        )
    )


def anonymous_release(model: Model, k: int = 10) -> DataFrame:
    """Affected users in groups of at least ``k`` who share all that is said of them.

    A user is described by residence country, sector of the organisation and highest sensitivity level
    exposed (0: none). Users in a group smaller than ``k`` are described again without the level, then
    without the sector, then without the country (null: not said). The fewer than ``k`` who are left appear nowhere.

    Users are counted per description first; the rounds only see these counts, whose number the
    catalogues bound.
    """
    levels = F.broadcast(_type_levels(model).select("id_tipo_dato_expuesto", "nivel_categoria_sensibilidad"))
    exposed = (
        model.exposure.select("id_usuario", "id_tipo_dato_expuesto")
        .join(levels, "id_tipo_dato_expuesto")
        .groupBy("id_usuario")
        .agg(F.max("nivel_categoria_sensibilidad").alias("nivel"), F.count(F.lit(1)).alias("n"))
    )
    sector_of = model.organization.select("id_organizacion", "id_sector_economico").join(F.broadcast(model.sector), "id_sector_economico")
    traits = ["pais_residencia", "nombre_sector_economico", "nivel_sensibilidad_maximo"]
    groups = (
        model.user.select("id_usuario", "id_organizacion", F.col("id_pais_residencia_usuario").alias("id_pais"))
        .join(F.broadcast(model.country.withColumnRenamed("nombre_pais", "pais_residencia")), "id_pais")
        .join(sector_of, "id_organizacion")
        .join(exposed, "id_usuario", "left")
        .withColumn("nivel_sensibilidad_maximo", F.coalesce("nivel", F.lit(0)).cast("smallint"))
        .groupBy(*traits)
        .agg(F.count(F.lit(1)).alias("usuarios"), F.coalesce(F.sum("n"), F.lit(0)).alias("exposiciones"))
        .withColumn("dichos", F.when(F.col("usuarios") >= k, len(traits)))
    )
    for said in (2, 1):
        waiting = F.sum(F.when(F.col("dichos").isNull(), F.col("usuarios"))).over(Window.partitionBy(*traits[:said]))
        groups = groups.withColumn("juntos", waiting).withColumn("dichos", F.coalesce("dichos", F.when(F.col("juntos") >= k, said)))
    return (
        groups.select(*(F.when(F.col("dichos") > i, F.col(c)).alias(c) for i, c in enumerate(traits)), "usuarios", "exposiciones")
        .groupBy(*traits)
        .agg(F.sum("usuarios").alias("usuarios"), F.sum("exposiciones").alias("exposiciones"))
        .where(F.col("usuarios") >= k)
    )


def rebuild_flat(model: Model) -> DataFrame:
    """The typed flat extract rebuilt from the model: one row per stored exposure."""
    org = (
        model.organization.join(F.broadcast(model.sector), "id_sector_economico")
        .join(F.broadcast(model.country.withColumnRenamed("id_pais", "id_pais_organizacion")), "id_pais_organizacion")
        .select(
            "id_organizacion",
            "nombre_organizacion",
            F.col("nombre_sector_economico").alias("sector_organizacion"),
            F.col("nombre_pais").alias("pais_organizacion"),
            F.col("tamano_empleado_organizacion").alias("tamano_empleados_organizacion"),
        )
    )
    breach = (
        model.breach.join(F.broadcast(model.vector), "id_vector_ataque")
        .join(F.broadcast(model.severity), "id_severidad_incidente")
        .select(
            "id_brecha_seguridad",
            "codigo_brecha",
            F.col("fecha_ocurrencia_brecha").alias("fecha_ocurrencia"),
            F.col("fecha_deteccion_brecha").alias("fecha_deteccion"),
            F.col("nombre_vector_ataque").alias("vector_ataque"),
            F.col("nombre_severidad_incidente").alias("severidad_incidente"),
            F.col("registros_afectados_total_brecha").alias("registros_afectados_total"),
            F.col("costo_estimado_total_brecha").alias("costo_estimado_total"),
        )
    )
    user = model.user.join(
        F.broadcast(model.country.withColumnRenamed("id_pais", "id_pais_residencia_usuario")), "id_pais_residencia_usuario"
    ).select(
        "id_usuario",
        "codigo_usuario",
        "pseudonimo_usuario",
        "email_hash_usuario",
        F.col("nombre_pais").alias("pais_residencia_usuario"),
        "fecha_registro_usuario",
    )
    types = _type_levels(model).select(
        "id_tipo_dato_expuesto",
        F.col("nombre_tipo_dato_expuesto").alias("tipo_dato_expuesto"),
        F.col("nombre_categoria_sensibilidad").alias("categoria_sensibilidad_dato"),
    )
    return (
        model.exposure.join(breach, "id_brecha_seguridad")
        .join(org, "id_organizacion")
        .join(user, "id_usuario")
        .join(F.broadcast(types), "id_tipo_dato_expuesto")
        .select(*FLAT_COLUMNS)
    )


# --- reference SQL ---------------------------------------------------------------------------
# Each report stated in plain SQL (DuckDB dialect) over the lenient model's common table
# expressions; tests compare the DataFrame reports with them.

USER_LOOKUP_STATUS_SQL = LENIENT_MODEL_SQL + """
SELECT r.id_solicitud, r.codigo_usuario, u.codigo_usuario IS NOT NULL AS encontrado,
       CASE WHEN u.codigo_usuario IS NULL
            THEN 'No existe un usuario con código ' || COALESCE(r.codigo_usuario, '(vacío)') END AS mensaje
FROM solicitudes_acceso r LEFT JOIN usuario u ON u.codigo_usuario = r.codigo_usuario
"""

_METRICS = """
SELECT b.codigo_brecha,
       CAST(b.fecha_deteccion_brecha - b.fecha_ocurrencia_brecha AS INTEGER) AS dias_hasta_deteccion,
       CAST(COALESCE(m.usuarios, 0) AS INTEGER) AS usuarios_afectados,
       COALESCE(m.critico, false) AS expuso_dato_critico
FROM brecha_seguridad b
LEFT JOIN (SELECT e.id_brecha_seguridad, count(DISTINCT e.id_usuario) AS usuarios,
                  bool_or(c.nivel_categoria_sensibilidad = 4) AS critico
           FROM brecha_usuario_tipo_dato e
           JOIN tipo_dato_expuesto t ON t.id_tipo_dato_expuesto = e.id_tipo_dato_expuesto
           JOIN categoria_sensibilidad c ON c.id_categoria_sensibilidad = t.id_categoria_sensibilidad
           GROUP BY 1) m ON m.id_brecha_seguridad = b.id_brecha_seguridad
"""

BREACH_METRICS_SQL = LENIENT_MODEL_SQL + _METRICS
DAYS_TO_DETECTION_SQL = LENIENT_MODEL_SQL + "SELECT codigo_brecha, dias_hasta_deteccion FROM (" + _METRICS + ")"
AFFECTED_USERS_SQL = LENIENT_MODEL_SQL + "SELECT codigo_brecha, usuarios_afectados FROM (" + _METRICS + ")"
EXPOSED_CRITICAL_DATA_SQL = LENIENT_MODEL_SQL + "SELECT codigo_brecha, expuso_dato_critico FROM (" + _METRICS + ")"

BREACHES_PER_USER_LIST_SQL = LENIENT_MODEL_SQL + """
SELECT u.codigo_usuario, l.brechas
FROM usuario u
LEFT JOIN (SELECT p.id_usuario, string_agg(p.codigo_brecha, ',' ORDER BY p.codigo_brecha) AS brechas
           FROM (SELECT DISTINCT e.id_usuario, b.codigo_brecha FROM brecha_usuario_tipo_dato e
                 JOIN brecha_seguridad b ON b.id_brecha_seguridad = e.id_brecha_seguridad) p
           GROUP BY 1) l ON l.id_usuario = u.id_usuario
"""

REBUILD_FLAT_SQL = LENIENT_MODEL_SQL + """
SELECT o.nombre_organizacion, s.nombre_sector_economico AS sector_organizacion, po.nombre_pais AS pais_organizacion,
       o.tamano_empleado_organizacion AS tamano_empleados_organizacion, b.codigo_brecha,
       b.fecha_ocurrencia_brecha AS fecha_ocurrencia, b.fecha_deteccion_brecha AS fecha_deteccion,
       v.nombre_vector_ataque AS vector_ataque, sv.nombre_severidad_incidente AS severidad_incidente,
       b.registros_afectados_total_brecha AS registros_afectados_total, b.costo_estimado_total_brecha AS costo_estimado_total,
       u.codigo_usuario, u.pseudonimo_usuario, u.email_hash_usuario, pr.nombre_pais AS pais_residencia_usuario,
       u.fecha_registro_usuario, t.nombre_tipo_dato_expuesto AS tipo_dato_expuesto,
       c.nombre_categoria_sensibilidad AS categoria_sensibilidad_dato, e.fecha_notificacion_usuario
FROM brecha_usuario_tipo_dato e
JOIN brecha_seguridad b ON b.id_brecha_seguridad = e.id_brecha_seguridad
JOIN organizacion o ON o.id_organizacion = e.id_organizacion
JOIN sector_economico s ON s.id_sector_economico = o.id_sector_economico
JOIN pais po ON po.id_pais = o.id_pais_organizacion
JOIN vector_ataque v ON v.id_vector_ataque = b.id_vector_ataque
JOIN severidad_incidente sv ON sv.id_severidad_incidente = b.id_severidad_incidente
JOIN usuario u ON u.id_usuario = e.id_usuario
JOIN pais pr ON pr.id_pais = u.id_pais_residencia_usuario
JOIN tipo_dato_expuesto t ON t.id_tipo_dato_expuesto = e.id_tipo_dato_expuesto
JOIN categoria_sensibilidad c ON c.id_categoria_sensibilidad = t.id_categoria_sensibilidad
"""

REQUEST_MATCH_CI_AI_SQL = LENIENT_MODEL_SQL + """
SELECT r.id_solicitud, r.codigo_usuario, u.codigo_usuario AS codigo_encontrado
FROM solicitudes_acceso r
JOIN usuario u ON lower(strip_accents(r.codigo_usuario)) = lower(strip_accents(u.codigo_usuario))
WHERE r.codigo_usuario IS NOT NULL AND r.codigo_usuario <> ''
"""

EXPOSURE_VOLUME_BY_ORGANIZATION_SQL = LENIENT_MODEL_SQL + """
SELECT o.nombre_organizacion, count(DISTINCT e.id_brecha_seguridad)::BIGINT AS brechas,
       count(DISTINCT e.id_usuario)::BIGINT AS usuarios_afectados,
       count(*) FILTER (WHERE c.nivel_categoria_sensibilidad = 1)::BIGINT AS exposiciones_nivel_1,
       count(*) FILTER (WHERE c.nivel_categoria_sensibilidad = 2)::BIGINT AS exposiciones_nivel_2,
       count(*) FILTER (WHERE c.nivel_categoria_sensibilidad = 3)::BIGINT AS exposiciones_nivel_3,
       count(*) FILTER (WHERE c.nivel_categoria_sensibilidad = 4)::BIGINT AS exposiciones_nivel_4
FROM organizacion o
LEFT JOIN brecha_usuario_tipo_dato e ON o.id_organizacion = e.id_organizacion
LEFT JOIN tipo_dato_expuesto t ON t.id_tipo_dato_expuesto = e.id_tipo_dato_expuesto
LEFT JOIN categoria_sensibilidad c ON c.id_categoria_sensibilidad = t.id_categoria_sensibilidad
GROUP BY o.nombre_organizacion
"""

REPEATED_ATTACKS_SQL = LENIENT_MODEL_SQL + """
SELECT b.codigo_brecha, o.nombre_organizacion, v.nombre_vector_ataque, b.fecha_ocurrencia_brecha, count(*) AS previas,
       last(a.codigo_brecha ORDER BY a.fecha_deteccion_brecha, a.codigo_brecha) AS codigo_brecha_anterior,
       CAST(b.fecha_ocurrencia_brecha - max(a.fecha_deteccion_brecha) AS INTEGER) AS dias_transcurridos
FROM brecha_seguridad b
JOIN brecha_seguridad a ON a.id_organizacion = b.id_organizacion AND a.id_vector_ataque = b.id_vector_ataque
                       AND a.fecha_deteccion_brecha < b.fecha_ocurrencia_brecha
JOIN organizacion o ON o.id_organizacion = b.id_organizacion
JOIN vector_ataque v ON v.id_vector_ataque = b.id_vector_ataque
GROUP BY b.codigo_brecha, o.nombre_organizacion, v.nombre_vector_ataque, b.fecha_ocurrencia_brecha
"""

ANONYMOUS_RELEASE_SQL = LENIENT_MODEL_SQL + """,
persona AS (
  SELECT u.id_usuario, p.nombre_pais AS pais, s.nombre_sector_economico AS sector,
         CAST(COALESCE(max(c.nivel_categoria_sensibilidad), 0) AS SMALLINT) AS nivel, count(e.id_usuario) AS n
  FROM usuario u
  JOIN pais p ON p.id_pais = u.id_pais_residencia_usuario
  JOIN organizacion o ON o.id_organizacion = u.id_organizacion
  JOIN sector_economico s ON s.id_sector_economico = o.id_sector_economico
  LEFT JOIN brecha_usuario_tipo_dato e ON e.id_usuario = u.id_usuario
  LEFT JOIN tipo_dato_expuesto t ON t.id_tipo_dato_expuesto = e.id_tipo_dato_expuesto
  LEFT JOIN categoria_sensibilidad c ON c.id_categoria_sensibilidad = t.id_categoria_sensibilidad
  GROUP BY ALL
),
primera AS (SELECT *, count(*) OVER (PARTITION BY pais, sector, nivel) AS juntos FROM persona),
segunda AS (SELECT * EXCLUDE juntos, count(*) OVER (PARTITION BY pais, sector) AS juntos FROM primera WHERE juntos < 10),
tercera AS (SELECT * EXCLUDE juntos, count(*) OVER (PARTITION BY pais) AS juntos FROM segunda WHERE juntos < 10),
cuarta AS (SELECT * EXCLUDE juntos, count(*) OVER () AS juntos FROM tercera WHERE juntos < 10),
publicada AS (
  SELECT pais, sector, nivel, n FROM primera WHERE juntos >= 10
  UNION ALL SELECT pais, sector, NULL, n FROM segunda WHERE juntos >= 10
  UNION ALL SELECT pais, NULL, NULL, n FROM tercera WHERE juntos >= 10
  UNION ALL SELECT NULL, NULL, NULL, n FROM cuarta WHERE juntos >= 10
)
SELECT pais AS pais_residencia, sector AS nombre_sector_economico, nivel AS nivel_sensibilidad_maximo,
       count(*) AS usuarios, CAST(sum(n) AS BIGINT) AS exposiciones
FROM publicada GROUP BY ALL
"""
