"""Reports, SQL routines and model checks on small made-up models with answers written by hand."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from breachlake import schema
from breachlake.errors import LoadRejected
from breachlake.operators import quality as Q
from breachlake.operators import reports as R
from breachlake.operators.normalize import build_in_memory
from breachlake.plans import load as P
from breachlake.plans.sql import register_routines
from breachlake.storage.export import export_csv
from breachlake.storage.store import ModelStore
from helpers import flat_rows, user

MAIL = {"tipo_dato_expuesto": "Correo", "categoria_sensibilidad_dato": "Media"}


def _store(spark, scratch):
    return ModelStore(spark, f"{scratch}/stores/{uuid.uuid4().hex}")


def _two_breaches(spark):
    return build_in_memory(
        flat_rows(
            spark,
            [
                user(1),
                user(1, **MAIL, fecha_notificacion_usuario="2026-01-08"),
                user(2, **MAIL, fecha_notificacion_usuario="2026-03-01"),
                user(3, codigo_brecha="BR-0000002", severidad_incidente="Media", **MAIL, fecha_deteccion="2026-01-20"),
            ],
        )
    )


def test_readable_views(spark):
    model = _two_breaches(spark)
    history = [tuple(r) for r in R.user_history(model, "US-0000001").collect()]
    assert history == [
        ("BR-0000001", "Correo", "Media", "Acme, S.A.", dt.date(2026, 1, 8)),
        ("BR-0000001", "Historial Medico", "Critica", "Acme, S.A.", dt.date(2026, 1, 20)),
    ]
    exposure = {tuple(r) for r in R.user_exposure_detail(model, "US-0000002").collect()}
    assert exposure == {("US-0000002", "user_2", "BR-0000001", "Acme, S.A.", "Correo", "Media", 2, dt.date(2026, 1, 10), dt.date(2026, 3, 1))}
    breach = R.breach_detail(model).where("codigo_brecha = 'BR-0000002'").first()
    assert (breach.nombre_organizacion, breach.nombre_sector_economico, breach.pais_organizacion) == ("Acme, S.A.", "Salud", "Chile")
    assert (breach.nombre_vector_ataque, breach.nombre_severidad_incidente, breach.dias_hasta_deteccion) == ("Phishing", "Media", 19)


def test_access_request_histories(spark):
    # Made-up access requests: one repeats a user, one names nobody.
    requests = spark.createDataFrame([(1, "US-0000002"), (2, "US-0000002"), (3, "US-9999999")], "id_solicitud bigint, codigo_usuario string")
    rows = R.access_request_histories(_two_breaches(spark), requests).collect()
    assert sorted((r.id_solicitud, r.codigo_brecha, r.nombre_tipo_dato_expuesto) for r in rows) == [(1, "BR-0000001", "Correo"), (2, "BR-0000001", "Correo")]


def test_sql_routines(spark):
    register_routines(spark, _two_breaches(spark))
    report = spark.sql("SELECT * FROM sp_brechas_criticas_ultimo_anio(DATE '2026-09-22')").collect()
    assert [tuple(r) for r in report] == [("Acme, S.A.", "BR-0000001", dt.date(2026, 1, 10), "Phishing", 2)]
    assert spark.sql("SELECT * FROM sp_brechas_criticas_ultimo_anio(DATE '2025-09-22')").count() == 0
    today = spark.sql("SELECT current_date()").first()[0]
    without_date = spark.sql("SELECT * FROM sp_brechas_criticas_ultimo_anio()").collect()
    assert without_date == spark.sql(f"SELECT * FROM sp_brechas_criticas_ultimo_anio(DATE '{today}')").collect()
    history = spark.sql("SELECT codigo_brecha, nombre_tipo_dato_expuesto FROM sp_historial_exposicion_usuario('US-0000003')").collect()
    assert [tuple(r) for r in history] == [("BR-0000002", "Correo")]


def test_notification_lags(spark):
    row = {r.nivel_severidad_incidente: r for r in R.notification_lag_distribution(_two_breaches(spark)).collect()}
    assert tuple(row[3]) == (3, "Alta", 3, 1, 1, -2, 10, 50, 50, 50, pytest.approx(58 / 3))
    assert tuple(row[2])[2:10] == (1, 0, 0, 0, 0, 0, 0, 0)


def test_organizations_without_exposures_are_listed_with_zeros(spark):
    model = _two_breaches(spark)
    other = model.organization.select(*(F.lit(99).cast(f.dataType).alias(f.name) if f.name == "id_organizacion" else F.lit("Otra").alias(f.name) if f.name == "nombre_organizacion" else f.name for f in model.organization.schema)).limit(1)
    rows = {r.nombre_organizacion: tuple(r)[1:] for r in R.exposure_volume_by_organization(model.with_table("organizacion", model.organization.union(other))).collect()}
    assert rows == {"Acme, S.A.": (2, 3, 0, 3, 0, 1), "Otra": (0, 0, 0, 0, 0, 0)}


def test_impact_cube(spark):
    cube = {tuple(r)[:3]: tuple(r)[3:] for r in R.breach_impact_cube(_two_breaches(spark)).collect()}
    assert cube[None, None, None] == (2, 3, 1000, Decimal("2001.00"))
    assert cube["Salud", None, 3] == (1, 2, 500, Decimal("1000.50"))
    assert len(cube) == 12


def test_data_types_exposed_together(spark):
    phone = {"tipo_dato_expuesto": "Telefono", "categoria_sensibilidad_dato": "Baja"}
    rows = [user(1), user(1, **MAIL), user(2, **MAIL), user(2, codigo_brecha="BR-0000002", **phone), user(3, **phone), user(3, **MAIL)]
    pairs = R.data_types_exposed_together(build_in_memory(flat_rows(spark, rows))).collect()
    assert sorted(map(tuple, pairs)) == [("Correo", "Historial Medico", 1, 1), ("Correo", "Telefono", 2, 1)]


def test_new_and_repeat_victims(spark):
    march = {"codigo_brecha": "BR-0000002", "fecha_deteccion": "2026-03-31"}
    model = build_in_memory(flat_rows(spark, [user(1), user(2), user(2, **march), user(3, **march)]))
    assert sorted(map(tuple, R.new_and_repeat_victims(model).collect())) == [
        (dt.date(2026, 1, 1), 2, 2, 0, 2),
        (dt.date(2026, 2, 1), 0, 0, 0, 2),
        (dt.date(2026, 3, 1), 2, 1, 1, 3),
    ]


def test_line_faults(spark):
    # Made-up lines with deliberately corrupted values.
    rows = [user(1), user(2, fecha_deteccion="2025-01-01", severidad_incidente="Extrema", codigo_brecha=None), user(3, tamano_empleados_organizacion="0", costo_estimado_total="x" * 3, email_hash_usuario="ABC", codigo_usuario="US-00000003")]
    faults = Q.with_line_faults(flat_rows(spark, rows)).select("linea", F.inline("faltas")).collect()
    assert {(r.linea, r.columna, r.falta, r.valor) for r in faults} == {
        (3, "fecha_deteccion", "orden", "2025-01-01"),
        (3, "severidad_incidente", "etiqueta", "Extrema"),
        (3, "codigo_brecha", "vacio", None),
        (4, "tamano_empleados_organizacion", "rango", "0"),
        (4, "costo_estimado_total", "tipo", "xxx"),
        (4, "email_hash_usuario", "hash", "ABC"),
        (4, "codigo_usuario", "largo", "US-00000003"),
    }


def test_checks_find_planted_violations(spark):
    model = _two_breaches(spark)

    def changed(table, condition, **values):
        rows = model[table]
        return model.with_table(table, rows.select(*(F.when(F.expr(condition), F.lit(values[f.name]).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name) if f.name in values else f.name for f in rows.schema)))

    orphans = {tuple(r)[:-1]: r.huerfanos for r in Q.check_foreign_key(changed("usuario", "id_usuario = 2", id_pais_residencia_usuario=77)).collect()}
    assert sum(orphans.values()) == 1
    pairs = Q.check_composite_foreign_key(changed("brecha_usuario_tipo_dato", "id_usuario = 2", id_organizacion=77)).collect()
    assert [r.huerfanos for r in pairs] == [1, 1]
    assert Q.check_level_range(changed("severidad_incidente", "nivel_severidad_incidente = 2", nivel_severidad_incidente=5)).count() == 1
    assert Q.check_same_organization(changed("usuario", "id_usuario = 1", id_organizacion=77)).first()[0] == 2
    without = model.with_table("brecha_usuario_tipo_dato", model.exposure.where("id_usuario <> 3"))
    assert Q.check_breach_has_exposure(without).first()[0] == 1
    assert Q.check_user_has_exposure(without).first()[0] == 1


@pytest.mark.parametrize("place", [0, 1])
@pytest.mark.parametrize(
    "bad",
    [
        {"registros_afectados_total": "-5"},
        {"costo_estimado_total": "-0.01"},
        {"tamano_empleados_organizacion": "0", "sector_organizacion": "Zoologia"},
        {"tamano_empleados_organizacion": "0", "sector_organizacion": "Agro"},
        {"fecha_ocurrencia": "2026-01-11"},
    ],
)
def test_a_bad_value_is_refused_whichever_variant_would_be_kept(spark, scratch, bad, place):
    rows = [user(1), user(2)]
    rows[place] |= bad
    with pytest.raises(LoadRejected):
        P.lenient_load(_store(spark, scratch), flat_rows(spark, rows))


def test_one_user_is_read_from_one_folder(spark, scratch, monkeypatch):
    monkeypatch.setattr("breachlake.storage.store.USERS_PER_FOLDER", 2)
    monkeypatch.setattr(schema, "USERS_PER_FOLDER", 2)
    store = _store(spark, scratch)
    P.lenient_load(store, flat_rows(spark, [user(n) for n in range(1, 8)]))
    P.append_delivery(store, flat_rows(spark, [user(3, **MAIL), user(9)]))
    model = store.read()
    history = R.user_history(model, "US-0000003")
    assert [r.nombre_tipo_dato_expuesto for r in history.collect()] == ["Correo", "Historial Medico"]
    files = model.exposures_of(3).select(F.input_file_name().alias("f")).distinct().collect()
    assert {r.f.rsplit("/", 2)[1] for r in files} == {"grupo_usuarios=1"}
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(grupo_usuarios" in plan
    assert sorted(model.exposure_by_user.drop(schema.USER_FOLDER).collect()) == sorted(model.exposure.collect())


def test_exported_names_keep_spaces_commas_and_quotes(spark, scratch):
    names = ["  Acme ", 'Uno, "Dos"', "Tres\t", "Cuatro"]
    report = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "orden int, nombre string").orderBy("orden")
    assert [r.nombre for r in export_csv(report, f"{scratch}/export-{uuid.uuid4().hex}").collect()] == names


def test_repeated_attacks(spark):
    def attack(n, occurred, detected, **values):
        return user(1, codigo_brecha=f"BR-{n:07d}", fecha_ocurrencia=occurred, fecha_deteccion=detected, **values)

    lines = [
        attack(1, "2020-01-01", "2020-02-01"),
        attack(2, "2020-01-15", "2020-02-01"),
        attack(3, "2020-02-01", "2020-02-01"),  # struck on the day of the detections, so none came before
        attack(4, "2020-02-02", "2020-03-01"),
        attack(5, "2020-02-20", "2020-02-25"),  # breach 4 was still undetected
        attack(6, "2021-01-01", "2021-01-01", vector_ataque="Ransomware"),
        attack(7, "2021-01-01", "2021-01-01"),
    ]
    rows = R.repeated_attacks(build_in_memory(flat_rows(spark, lines))).select("codigo_brecha", "previas", "codigo_brecha_anterior", "dias_transcurridos")
    assert sorted(map(tuple, rows.collect())) == [
        ("BR-0000004", 3, "BR-0000003", 1),
        ("BR-0000005", 3, "BR-0000003", 19),
        ("BR-0000007", 5, "BR-0000004", 306),
    ]


def test_anonymous_release_describes_users_less_finely_until_enough_share_it(spark):
    countries = ["Peru"] * 3 + ["Peru"] * 2 + ["Chile"] * 2 + ["Cuba"]
    kinds = [{}] * 3 + [MAIL] + [{"tipo_dato_expuesto": "Huella", "categoria_sensibilidad_dato": "Alta"}] + [{}, MAIL] + [{}]
    lines = [user(n, pais_residencia_usuario=country, **kind) for n, (country, kind) in enumerate(zip(countries, kinds, strict=True))]
    model = build_in_memory(flat_rows(spark, lines))
    released = {tuple(r) for r in R.anonymous_release(model, k=2).collect()}
    # Three share everything, two pairs only country and sector; nobody shares Cuba.
    assert released == {("Peru", "Salud", 4, 3, 3), ("Peru", "Salud", None, 2, 2), ("Chile", "Salud", None, 2, 2)}
    assert {tuple(r) for r in R.anonymous_release(model, k=4).collect()} == {("Peru", "Salud", None, 5, 5)}
    assert {tuple(r) for r in R.anonymous_release(model, k=6).collect()} == {(None, None, None, 8, 8)}
    assert R.anonymous_release(model, k=9).isEmpty()
