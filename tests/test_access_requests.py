"""Streams of access requests: cases, late requests, resuming, and answers written once."""

import datetime as dt
import uuid

from breachlake.operators.normalize import build_in_memory
from breachlake.streaming.requests import access_cases, answer_cases, keep_requests
from helpers import flat_rows, user

REQUESTS = "id_solicitud bigint, codigo_usuario string, fecha_solicitud timestamp_ntz, canal string"
MAIL = {"tipo_dato_expuesto": "Correo", "categoria_sensibilidad_dato": "Media"}


def test_late_requests_join_cases_and_each_case_is_answered_once(spark, scratch):
    model = build_in_memory(flat_rows(spark, [user(1), user(1, **MAIL), user(2)]))
    folder = f"{scratch}/requests-{uuid.uuid4().hex}"

    def arrive(*requests):
        """Made-up requests: number, user and minute of the day."""
        rows = [(n, code, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minute), None) for n, code, minute in requests]
        spark.createDataFrame(rows, REQUESTS).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        cases = access_cases(keep_requests(spark, model, f"{folder}/landing", folder), model).checkpoint()
        answers = answer_cases(cases, model, folder)
        found = {(r.id_solicitud, r.codigo_usuario[-1], r.inicio.hour * 60 + r.inicio.minute, r.fin.hour * 60 + r.fin.minute, r.solicitudes, r.brechas, r.exposiciones) for r in cases.collect()}
        return found, sorted((r.id_solicitud, r.nombre_tipo_dato_expuesto) for r in answers.collect())

    one, two = "US-0000001", "US-0000002"
    first = arrive((1, one, 100), (2, one, 130), (3, one, 161), (4, two, 130), (5, "us-0000001", 131), (6, None, 100), (7, one + " ", 5))
    told = [(1, "Correo"), (1, "Historial Medico"), (3, "Correo"), (3, "Historial Medico"), (4, "Historial Medico")]
    assert first == ({(1, "1", 100, 130, 2, 1, 2), (3, "1", 161, 161, 1, 1, 2), (4, "2", 130, 130, 1, 1, 1)}, told)
    # A late request joins the first two cases; another one comes long before them.
    second = arrive((8, one, 145), (9, two, 10))
    assert second == ({(1, "1", 100, 161, 4, 1, 2), (4, "2", 130, 130, 1, 1, 1), (9, "2", 10, 10, 1, 1, 1)}, told + [(9, "Historial Medico")])
