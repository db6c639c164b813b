"""Loads into a versioned store: gates, strict mode, publishing, appends and replays."""

import uuid

import pytest
from pyspark.sql import functions as F

from breachlake import jobs
from breachlake.errors import LoadRejected
from breachlake.operators import pending
from breachlake.operators import quality as Q
from breachlake.operators.normalize import LINE_KEYS
from breachlake.plans import load as P
from breachlake.sources.flat import read_staged_flat
from breachlake.storage.store import ModelStore
from helpers import flat_rows, user


def _store(spark, scratch):
    return ModelStore(spark, f"{scratch}/stores/{uuid.uuid4().hex}")


def _counts(df):
    return {r["tabla"]: r["registros"] for r in df.collect()}


def test_strict_rejects_the_dirty_extract_and_keeps_the_old_version(spark, scratch, data_dir):
    store = _store(spark, scratch)
    flat = read_staged_flat(spark, f"{data_dir}/sf0.001/sabana.parquet")
    first = P.lenient_load(store, flat)
    before = _counts(first.counts)
    with pytest.raises(LoadRejected):
        P.strict_full_refresh(store, flat)
    assert store.current_version() == first.version
    assert _counts(P.row_counts(store.read())) == before


def test_strict_on_a_faultless_extract_equals_lenient(spark, scratch):
    rows = [user(1), user(2), user(3, codigo_brecha="BR-0000002", tipo_dato_expuesto="Correo", categoria_sensibilidad_dato="Media")]
    strict = P.strict_full_refresh(_store(spark, scratch), flat_rows(spark, rows))
    lenient = P.lenient_load(_store(spark, scratch), flat_rows(spark, rows))
    for name in strict.model.tables:
        assert sorted(strict.model[name].collect()) == sorted(lenient.model[name].collect())


@pytest.mark.parametrize(
    "bad",
    [
        {"severidad_incidente": "Extrema"},
        {"fecha_ocurrencia": "2026-02-30"},
        {"tamano_empleados_organizacion": "12.5"},
        {"tamano_empleados_organizacion": "0"},
        {"costo_estimado_total": "-1.00"},
        {"email_hash_usuario": "0123456789abcdef0123456789abcdef0"},
        {"codigo_usuario": "US-00000001"},
        {"fecha_deteccion": "2025-12-01"},
        {"fecha_notificacion_usuario": None},
    ],
)
def test_gates_reject_bad_values_in_both_modes(spark, scratch, bad):
    rows = [user(1), user(2, **bad)]
    for load in (P.lenient_load, P.strict_full_refresh):
        store = _store(spark, scratch)
        with pytest.raises(LoadRejected):
            load(store, flat_rows(spark, rows))
        assert store.current_version() is None


def test_unknown_labels_are_listed(spark, scratch):
    rows = [user(1, severidad_incidente="Extrema"), user(2, categoria_sensibilidad_dato="alta")]
    with pytest.raises(LoadRejected, match="Extrema"):
        P.lenient_load(_store(spark, scratch), flat_rows(spark, rows))


def test_shared_pseudonym_fails_both_modes(spark, scratch):
    rows = [user(1), user(2, pseudonimo_usuario="user_1")]
    with pytest.raises(LoadRejected, match="check_unique"):
        P.lenient_load(_store(spark, scratch), flat_rows(spark, rows))


def test_strict_refuses_what_lenient_resolves(spark, scratch):
    cases = [
        [user(1), user(1)],
        [user(1), user(2, codigo_brecha=None)],
        [user(1, email_hash_usuario="0123456789ABCDEF0123456789ABCDEF")],
        [user(1), user(2, tamano_empleados_organizacion="999")],
        [user(1), user(2, nombre_organizacion="Otra Ltda.", codigo_brecha="BR-0000002"), user(2, codigo_brecha="BR-0000001", tipo_dato_expuesto="Correo", categoria_sensibilidad_dato="Media")],
    ]
    for rows in cases:
        with pytest.raises(LoadRejected):
            P.strict_full_refresh(_store(spark, scratch), flat_rows(spark, rows))
        assert P.lenient_load(_store(spark, scratch), flat_rows(spark, rows)).version == 1


def test_notification_before_detection_loads_and_is_audited(spark, scratch):
    rows = [user(1, fecha_notificacion_usuario="2026-01-05"), user(2)]
    outcome = P.lenient_load(_store(spark, scratch), flat_rows(spark, rows))
    from breachlake.operators.quality import check_notification_order

    assert check_notification_order(outcome.model).first()[0] == 1


def test_append_adds_only_new_keys_and_replay_changes_nothing(spark, scratch):
    store = _store(spark, scratch)
    P.lenient_load(store, flat_rows(spark, [user(1), user(2)]))
    before = {r["codigo_usuario"]: r["id_usuario"] for r in store.read().user.collect()}
    delivery = flat_rows(
        spark,
        [user(2, fecha_registro_usuario="2021-01-01"), user(3, codigo_brecha="BR-0000002"), user(0, codigo_brecha="BR-0000000")],
    )
    P.append_delivery(store, delivery)
    after = {r["codigo_usuario"]: r for r in store.read().user.collect()}
    assert {c: after[c]["id_usuario"] for c in before} == before
    assert str(after["US-0000002"]["fecha_registro_usuario"]) == "2020-05-05"
    assert after["US-0000000"]["id_usuario"] == 3 and after["US-0000003"]["id_usuario"] == 4
    counts = _counts(P.row_counts(store.read()))
    P.append_delivery(store, delivery)
    assert _counts(P.row_counts(store.read())) == counts
    assert counts["brecha_usuario_tipo_dato"] == 4


def test_append_delivery_equals_one_lenient_load_of_both(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    appended = _counts(jobs.append_delivery_counts(spark, src))
    both = jobs.flat_extract(spark, src).unionByName(jobs.delivery_records(spark, src))
    store = jobs.fresh_store(spark, "both")
    together = _counts(P.lenient_load(store, both).counts)
    assert appended == together


def test_append_rejects_a_new_user_reusing_a_stored_pseudonym(spark, scratch):
    store = _store(spark, scratch)
    P.lenient_load(store, flat_rows(spark, [user(1), user(2)]))
    version = store.current_version()
    with pytest.raises(LoadRejected, match="check_unique"):
        P.append_delivery(store, flat_rows(spark, [user(3, pseudonimo_usuario="user_1")]))
    assert store.current_version() == version
    assert store.read().user.count() == 2


def test_append_refreshes_statistics_from_merged_sketches(spark, scratch):
    from breachlake.operators.statistics import table_statistics

    store = _store(spark, scratch)
    P.lenient_load(store, flat_rows(spark, [user(1), user(2)]))
    outcome = P.append_delivery(store, flat_rows(spark, [user(3, codigo_brecha="BR-0000002"), user(1)]))
    merged = {(r["tabla"], r["columna"]): (r["filas"], r["nulos"], r["distintos"]) for r in outcome.statistics.collect()}
    fresh = {(r["tabla"], r["columna"]): (r["filas"], r["nulos"], r["distintos"]) for r in table_statistics(store.read()).collect()}
    assert merged == fresh
    assert merged[("usuario", "codigo_usuario")] == (3, 0, 3.0)


def test_only_the_kept_line_of_a_key_needs_a_notification_date(spark, scratch):
    repeat_without_date = [user(1, linea=2), user(2, linea=3), user(1, linea=4, fecha_notificacion_usuario=None)]
    outcome = P.lenient_load(_store(spark, scratch), flat_rows(spark, repeat_without_date))
    assert str(outcome.model.exposure.where("id_usuario = 1").first()["fecha_notificacion_usuario"]) == "2026-01-20"
    first_without_date = [user(1, linea=2, fecha_notificacion_usuario=None), user(2, linea=3), user(1, linea=4)]
    with pytest.raises(LoadRejected, match="bridge_lenient"):
        P.lenient_load(_store(spark, scratch), flat_rows(spark, first_without_date))


def test_lines_with_an_exposure_are_sorted_out_before_whole_lines_move(spark, monkeypatch):
    rows = flat_rows(spark, [user(1), user(2), user(3, codigo_brecha=None)])
    resolved = rows.where("codigo_brecha IS NOT NULL").select(*LINE_KEYS, (F.col("codigo_usuario") == "US-0000001").alias("_kept"))
    monkeypatch.setattr(pending, "KEY_HASHES", 1)  # all lines share one hash
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        aside = pending.lines_set_aside(rows, resolved)
        assert "BroadcastHashJoin" in aside._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.codigo_usuario, r.motivo) for r in aside.collect()) == [("US-0000002", "sin_entidad"), ("US-0000003", "sin_clave")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_row_gates_judge_each_value_once_and_report_lines(spark, scratch):
    bad = {"fecha_registro_usuario": "2020-5-5"}
    rows = flat_rows(spark, [user(1, **bad), user(1, tipo_dato_expuesto="Correo", **bad), user(2)])
    assert Q.extract_profile(rows.select("fecha_notificacion_usuario")).columns == ["cast_fecha_notificacion_usuario"]
    with pytest.raises(LoadRejected) as refused:
        P.lenient_load(_store(spark, scratch), rows)
    assert refused.value.gate == "cast_failures" and '"detalle":"2"' in str(refused.value)


def test_a_small_delivery_writes_few_files(spark, scratch):
    store = _store(spark, scratch)
    P.lenient_load(store, flat_rows(spark, [user(n) for n in range(1, 20)]))
    outcome = P.append_delivery(store, flat_rows(spark, [user(n, archivo="lote_0002.csv") for n in range(20, 40)]))
    assert outcome.model.user.count() == 39
    for rows in (outcome.model.user, outcome.model.exposure):
        # One file of each load.
        assert len(rows.inputFiles()) == 2
