"""Stored models over time: lines tried again, concurrent appends, compaction, corrections, erasure."""

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from breachlake.errors import VersionConflict
from breachlake.plans import load as P
from breachlake.schema import TABLE_NAMES
from breachlake.storage.store import ModelStore
from helpers import flat_rows, user


@pytest.fixture
def store(spark, scratch):
    return ModelStore(spark, f"{scratch}/stores/{uuid.uuid4().hex}")


def counts(frame):
    return {r.tabla: r.registros for r in frame.collect()}


def contents(model):
    return {name: sorted(map(tuple, model[name].collect()), key=repr) for name in TABLE_NAMES}


def natural_exposures(model):
    rows = model.exposure.join(model.user, "id_usuario").join(model.breach, "id_brecha_seguridad")
    return sorted(map(tuple, rows.select("codigo_brecha", "codigo_usuario", "id_tipo_dato_expuesto", "fecha_notificacion_usuario").collect()))


# --- lines tried again ---


def test_a_delivery_completes_lines_set_aside_earlier(spark, scratch, store):
    first = [
        user(1),
        user(2, pais_residencia_usuario=None),
        user(2, pais_residencia_usuario=None, tipo_dato_expuesto="Correo", categoria_sensibilidad_dato="Media"),
        # Breach and user are complete, but their organisation is only known once its sector is.
        user(3, nombre_organizacion="Nueva", sector_organizacion=None, codigo_brecha="BR-0000003"),
        user(4, codigo_brecha=None),
        user(5, tipo_dato_expuesto="Huella", categoria_sensibilidad_dato=None),
        user(6, codigo_brecha="BR-0000009", vector_ataque=None),
    ]
    delivered = [
        user(2, codigo_brecha="BR-0000002", archivo="lote_0002.csv"),
        user(7, nombre_organizacion="Nueva", codigo_brecha="BR-0000007", archivo="lote_0002.csv"),
        user(8, tipo_dato_expuesto="Huella", categoria_sensibilidad_dato="Alta", archivo="lote_0002.csv"),
        user(9, nombre_organizacion=None, archivo="lote_0002.csv"),
    ]
    P.lenient_load(store, flat_rows(spark, first))
    assert {(r.linea, r.motivo, r.resuelta) for r in P.pending_lines(store).collect()} == {
        (3, "sin_entidad", False), (4, "sin_entidad", False), (5, "sin_entidad", False), (6, "sin_clave", False), (7, "sin_entidad", False), (8, "sin_entidad", False)
    }
    P.append_delivery(store, flat_rows(spark, delivered))
    found = {(r.archivo[8], r.linea, r.motivo, r.resuelta) for r in P.pending_lines(store).collect()}
    assert found == {
        ("1", 3, "sin_entidad", True), ("1", 4, "sin_entidad", True), ("1", 5, "sin_entidad", True), ("1", 6, "sin_clave", False),
        ("1", 7, "sin_entidad", True), ("1", 8, "sin_entidad", False), ("2", 5, "sin_clave", False),
    }

    together = ModelStore(spark, f"{scratch}/stores/{uuid.uuid4().hex}")
    P.lenient_load(together, flat_rows(spark, first).unionByName(flat_rows(spark, delivered)))
    assert counts(P.row_counts(store.read())) == counts(P.row_counts(together.read()))
    unresolved = {r.motivo: r.filas for r in together.read_side("drops").collect()}
    assert (unresolved["sin_clave"], unresolved["sin_entidad"]) == (2, 1)

    before = counts(P.row_counts(store.read()))
    P.append_delivery(store, flat_rows(spark, delivered))
    assert counts(P.row_counts(store.read())) == before
    assert sorted((r.archivo[8], r.linea, r.motivo, r.resuelta) for r in P.pending_lines(store).collect()) == sorted(found)


# --- concurrent appends ---


def test_only_one_load_can_publish_a_version(spark, store):
    P.lenient_load(store, flat_rows(spark, [user(1)]))
    writers = [store.new_version(1) for _ in range(5)]
    for writer in writers:
        for name, folders in store.manifest(1).items():
            writer.reuse(name, folders)

    def commit(writer):
        try:
            return writer.commit()
        except VersionConflict:
            return None

    with ThreadPoolExecutor(5) as pool:
        assert sorted(pool.map(commit, writers), key=str) == [2, None, None, None, None]
    assert store.committed_versions() == [1, 2]


def test_appends_at_the_same_time_are_all_stored(spark, store):
    P.lenient_load(store, flat_rows(spark, [user(1)]))
    deliveries = [flat_rows(spark, [user(n, codigo_brecha=f"BR-000000{n}"), user(1), user(9)]) for n in (2, 3)]
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda lines: P.append_delivery(ModelStore(spark, store.root), lines), deliveries))
    model = store.read()
    assert store.committed_versions() == [1, 2, 3]
    assert sorted(r.codigo_usuario for r in model.user.collect()) == ["US-0000001", "US-0000002", "US-0000003", "US-0000009"]
    assert sorted(r.id_usuario for r in model.user.collect()) == [1, 2, 3, 4]
    assert [(b, u) for b, u, *_ in natural_exposures(model)] == [("BR-0000001", "US-0000001"), ("BR-0000001", "US-0000009"), ("BR-0000002", "US-0000002"), ("BR-0000003", "US-0000003")]


# --- compaction ---


# --- corrections ---


# --- erasure ---


# --- withdrawal ---


# --- searches that open few files ---
