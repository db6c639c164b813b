"""Small hand-made extracts: report boundaries, label rules, lookups and lenient choices."""

import datetime as dt
import re

from pyspark.sql import functions as F

from breachlake.operators import reports as R
from breachlake.operators.normalize import LINE_KEYS, build_in_memory, lenient_drop_report, resolve_exposures, exposure_groups
from helpers import flat_rows, user

AS_OF = "2026-09-22"


def _codes(df):
    return [r["codigo_brecha"] for r in df.collect()]


def test_detection_window_bounds_are_inclusive(spark):
    rows = [
        user(1, codigo_brecha="BR-0000001", fecha_ocurrencia="2025-01-01", fecha_deteccion="2026-09-22"),
        user(2, codigo_brecha="BR-0000002", fecha_ocurrencia="2025-01-01", fecha_deteccion="2025-09-22"),
        user(3, codigo_brecha="BR-0000003", fecha_ocurrencia="2025-01-01", fecha_deteccion="2025-09-21"),
        user(4, codigo_brecha="BR-0000004", fecha_ocurrencia="2025-01-01", fecha_deteccion="2026-09-23",
             fecha_notificacion_usuario="2026-10-01"),
    ]
    model = build_in_memory(flat_rows(spark, rows))
    assert sorted(_codes(R.critical_breaches(model, AS_OF))) == ["BR-0000001", "BR-0000002"]


def test_leap_day_window_starts_on_28_february(spark):
    rows = [
        user(1, codigo_brecha="BR-0000001", fecha_ocurrencia="2023-01-01", fecha_deteccion="2023-02-28"),
        user(2, codigo_brecha="BR-0000002", fecha_ocurrencia="2023-01-01", fecha_deteccion="2023-02-27"),
    ]
    model = build_in_memory(flat_rows(spark, rows))
    assert _codes(R.critical_breaches(model, dt.date(2024, 2, 29))) == ["BR-0000001"]


def test_severity_and_critical_data_both_required_and_all_users_counted(spark):
    rows = [
        user(1, codigo_brecha="BR-0000001", severidad_incidente="Media"),
        user(2, codigo_brecha="BR-0000002", severidad_incidente="Critica", tipo_dato_expuesto="Telefono", categoria_sensibilidad_dato="Baja"),
        user(3, codigo_brecha="BR-0000003", severidad_incidente="Crítica"),
        user(4, codigo_brecha="BR-0000003", severidad_incidente="Crítica", tipo_dato_expuesto="Telefono", categoria_sensibilidad_dato="Baja"),
        user(5, codigo_brecha="BR-0000003", severidad_incidente="Critica", tipo_dato_expuesto="Telefono", categoria_sensibilidad_dato="Baja"),
        user(5, codigo_brecha="BR-0000003", severidad_incidente="Critica", tipo_dato_expuesto="Correo", categoria_sensibilidad_dato="Media"),
    ]
    model = build_in_memory(flat_rows(spark, rows))
    out = R.critical_breaches(model, AS_OF).collect()
    assert [(r["codigo_brecha"], r["usuarios_afectados"]) for r in out] == [("BR-0000003", 3)]
    severity = {r["nivel_severidad_incidente"]: r["nombre_severidad_incidente"] for r in model.severity.collect()}
    assert severity == {2: "Media", 4: "Critica"}


def test_report_orders_by_users_then_code(spark):
    rows = [user(1, codigo_brecha="BR-0000009"), user(2, codigo_brecha="BR-0000002"), user(3, codigo_brecha="BR-0000005"),
            user(4, codigo_brecha="BR-0000005")]
    model = build_in_memory(flat_rows(spark, rows))
    assert _codes(R.critical_breaches(model, AS_OF)) == ["BR-0000005", "BR-0000002", "BR-0000009"]


def test_history_keeps_each_type_with_its_date_and_orders_ties(spark):
    rows = [
        user(1, tipo_dato_expuesto="Historial de Transacciones", categoria_sensibilidad_dato="Alta", fecha_notificacion_usuario="2026-02-01"),
        user(1, tipo_dato_expuesto="Historial Medico", fecha_notificacion_usuario="2026-02-01"),
        user(1, tipo_dato_expuesto="Correo", categoria_sensibilidad_dato="Media", fecha_notificacion_usuario="2026-01-15"),
        user(1, tipo_dato_expuesto="Correo", categoria_sensibilidad_dato="Media", fecha_notificacion_usuario="2026-01-12"),
    ]
    model = build_in_memory(flat_rows(spark, rows))
    out = R.user_history(model, "US-0000001").collect()
    assert [(r["nombre_tipo_dato_expuesto"], str(r["fecha_notificacion_usuario"])) for r in out] == [
        ("Correo", "2026-01-12"),
        ("Historial Medico", "2026-02-01"),
        ("Historial de Transacciones", "2026-02-01"),
    ]
    assert R.breach_metrics(model).collect()[0]["usuarios_afectados"] == 1


def test_unknown_null_and_lower_case_codes(spark):
    model = build_in_memory(flat_rows(spark, [user(1)]))
    assert R.user_history(model, "US-9999999").count() == 0
    assert R.user_history(model, None).count() == 0
    assert R.user_history(model, "us-0000001").count() == 0
    # Made-up access requests, including malformed codes.
    requests = spark.createDataFrame(
        [(1, "US-0000001"), (2, "us-0000001"), (3, None), (4, ""), (5, " US-0000001")],
        "id_solicitud bigint, codigo_usuario string",
    )
    status = {r["id_solicitud"]: (r["encontrado"], r["mensaje"]) for r in R.user_lookup_status(model, requests).collect()}
    assert status[1] == (True, None)
    assert status[2] == (False, "No existe un usuario con código us-0000001")
    assert status[3] == (False, "No existe un usuario con código (vacío)")
    assert status[4] == (False, "No existe un usuario con código ")
    matched = {r["id_solicitud"] for r in R.request_match_ci_ai(model, requests).collect()}
    assert matched == {1, 2}


def test_unknown_breach_measures_and_empty_breach(spark):
    model = build_in_memory(flat_rows(spark, [user(1)]))
    assert R.breach_metrics(model, "BR-9999999").count() == 0
    metrics = R.breach_metrics(model).collect()[0]
    assert (metrics["dias_hasta_deteccion"], metrics["usuarios_afectados"], metrics["expuso_dato_critico"]) == (9, 1, True)


def test_lenient_choices_and_drop_classes(spark):
    rows = [
        user(1, fecha_notificacion_usuario="2026-03-01"),
        user(1, fecha_notificacion_usuario="2026-02-01", email_hash_usuario="000000000000000000000000000000AB"),
        user(2, codigo_brecha=None),
        user(3, nombre_organizacion="Otra Ltda."),
        user(3, nombre_organizacion="Acme, S.A.", codigo_brecha="BR-0000002"),
        user(4, tamano_empleados_organizacion="90"),
    ]
    flat = flat_rows(spark, rows)
    model = build_in_memory(flat)
    dates = {(r["id_usuario"], str(r["fecha_notificacion_usuario"])) for r in model.exposure.collect()}
    assert (1, "2026-02-01") in dates
    assert model.organization.where(F.col("nombre_organizacion") == "Acme, S.A.").first()["tamano_empleado_organizacion"] == 90
    assert all(r["email_hash_usuario"] == r["email_hash_usuario"].lower() for r in model.user.collect())
    resolved = resolve_exposures(exposure_groups(flat), model.breach, model.user, model.data_type, model.organization)
    drops = {r["motivo"]: r["filas"] for r in lenient_drop_report(flat, resolved).collect()}
    assert drops["sin_clave"] == 1
    assert drops["repetida"] == 1
    assert drops["cargada"] == model.exposure.count()
    assert sum(drops.values()) == len(rows)


def test_rebuild_flat_round_trip(spark):
    rows = [user(1), user(2, tipo_dato_expuesto="Correo", categoria_sensibilidad_dato="Media"), user(3, codigo_brecha="BR-0000002")]
    model = build_in_memory(flat_rows(spark, rows))
    rebuilt = {tuple(str(v) for v in r) for r in R.rebuild_flat(model).collect()}
    expected = {tuple(r[c] for c in rebuilt_columns()) for r in rows}
    assert rebuilt == {tuple(str(v) for v in e) for e in expected}


def rebuilt_columns():
    from breachlake.schema import FLAT_COLUMNS

    return FLAT_COLUMNS


def test_exposure_lookups_carry_no_text_but_the_lines_keys(spark):
    flat = flat_rows(spark, [user(1)])
    model = build_in_memory(flat)
    resolved = resolve_exposures(exposure_groups(flat), model.breach, model.user, model.data_type, model.organization)
    assert {name for name, kind in resolved.dtypes if kind == "string"} == set(LINE_KEYS)


def test_lines_are_shuffled_once_to_be_grouped_and_to_meet_their_users(spark):
    rows = [user(1), user(1, linea=9), user(2, nombre_organizacion="Otra Ltda."), user(3, nombre_organizacion="Sin Sector", sector_organizacion=None), user(4, codigo_brecha=None)]
    flat = flat_rows(spark, rows)
    model = build_in_memory(flat)
    tables = (model.breach, model.user, model.data_type, model.organization)
    by_name = resolve_exposures(exposure_groups(flat), *tables).drop("_own_breach")
    by_id = resolve_exposures(exposure_groups(flat, model.organization), *tables)
    assert sorted(by_id.select(by_name.columns).collect(), key=str) == sorted(by_name.collect(), key=str)
    assert {r.nombre_organizacion for r in by_id.where("NOT _kept").collect()} >= {"Sin Sector"}
    plan = by_id._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and not re.search(r"hashpartitioning\(codigo_brecha#\d+, codigo_usuario#", plan)
