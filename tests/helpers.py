import decimal

import duckdb

from breachlake.schema import FLAT_COLUMNS, STAGED_FLAT_SCHEMA


def flat_rows(spark, rows):
    """A staged extract from dicts: missing columns are NULL; file and line are numbered."""
    data = []
    for i, r in enumerate(rows):
        data.append(tuple(r.get(c) for c in FLAT_COLUMNS) + (r.get("archivo", "lote_0001.csv"), r.get("linea", i + 2)))
    return spark.createDataFrame(data, STAGED_FLAT_SCHEMA)


def line(**overrides):
    """One valid extract line; the values are made up for the tests."""
    base = {
        "nombre_organizacion": "Acme, S.A.",
        "sector_organizacion": "Salud",
        "pais_organizacion": "Chile",
        "tamano_empleados_organizacion": "120",
        "codigo_brecha": "BR-0000001",
        "fecha_ocurrencia": "2026-01-01",
        "fecha_deteccion": "2026-01-10",
        "vector_ataque": "Phishing",
        "severidad_incidente": "Alta",
        "registros_afectados_total": "500",
        "costo_estimado_total": "1000.50",
        "codigo_usuario": "US-0000001",
        "pseudonimo_usuario": "zorro_1",
        "email_hash_usuario": "0123456789abcdef0123456789abcdef",
        "pais_residencia_usuario": "Peru",
        "fecha_registro_usuario": "2020-05-05",
        "tipo_dato_expuesto": "Historial Medico",
        "categoria_sensibilidad_dato": "Critica",
        "fecha_notificacion_usuario": "2026-01-20",
    }
    base.update(overrides)
    return base


def user(n: int, **overrides):
    """A line for made-up user number ``n`` with its own pseudonym and hash."""
    values = {"codigo_usuario": f"US-{n:07d}", "pseudonimo_usuario": f"user_{n}", "email_hash_usuario": f"{n:032x}"}
    values.update(overrides)
    return line(**values)


def duck(data_dir: str, sf: str):
    con = duckdb.connect()
    for t in ("sabana", "sabana_lineas", "solicitudes_acceso"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{sf}/{t}.parquet')")
    return con


def normalised(rows):
    out = []
    for r in rows:
        out.append(tuple(float(v) if isinstance(v, decimal.Decimal) else v for v in r))
    return sorted(out, key=repr)
