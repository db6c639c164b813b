"""The model's views and routines for SQL users, under their original names.

``register_routines`` exposes the ten tables as temporary views and adds:

* views ``v_exposicion_detalle``, ``v_brecha_detalle`` and ``v_brecha_medidas`` (users and
  critical-data flag of each breach with exposures);
* scalar functions ``fn_dias_hasta_deteccion``, ``fn_usuarios_afectados_brecha`` and
  ``fn_brecha_expuso_dato_critico`` of a breach id;
* table functions ``sp_brechas_criticas_ultimo_anio(fecha)`` (today if left out) and
  ``sp_historial_exposicion_usuario(codigo)``.

All are SQL functions, so Catalyst inlines them into the calling query and decorrelates
their subqueries into joins and aggregations; no row is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from breachlake.operators import reports as R
from breachlake.schema import TABLE_NAMES, Model

SCALAR_FUNCTIONS = {
    "fn_dias_hasta_deteccion": """
CREATE OR REPLACE TEMPORARY FUNCTION fn_dias_hasta_deteccion(p_id_brecha BIGINT)
RETURNS INT
RETURN SELECT first(dias_hasta_deteccion) FROM v_brecha_detalle WHERE id_brecha_seguridad = p_id_brecha
""",
    "fn_usuarios_afectados_brecha": """
CREATE OR REPLACE TEMPORARY FUNCTION fn_usuarios_afectados_brecha(p_id_brecha BIGINT)
RETURNS INT
RETURN SELECT CAST(coalesce(first(usuarios_afectados), 0) AS INT) FROM v_brecha_medidas WHERE id_brecha_seguridad = p_id_brecha
""",
    "fn_brecha_expuso_dato_critico": """
CREATE OR REPLACE TEMPORARY FUNCTION fn_brecha_expuso_dato_critico(p_id_brecha BIGINT)
RETURNS BOOLEAN
RETURN SELECT coalesce(first(expuso_dato_critico), false) FROM v_brecha_medidas WHERE id_brecha_seguridad = p_id_brecha
""",
}

TABLE_FUNCTIONS = {
    "sp_brechas_criticas_ultimo_anio": """
CREATE OR REPLACE TEMPORARY FUNCTION sp_brechas_criticas_ultimo_anio(p_fecha DATE DEFAULT NULL)
RETURNS TABLE (nombre_organizacion STRING, codigo_brecha STRING, fecha_deteccion_brecha DATE,
               nombre_vector_ataque STRING, usuarios_afectados BIGINT)
RETURN
  SELECT nombre_organizacion, codigo_brecha, fecha_deteccion_brecha, nombre_vector_ataque, usuarios_afectados
  FROM v_brecha_detalle JOIN v_brecha_medidas USING (id_brecha_seguridad)
  WHERE expuso_dato_critico
    AND nivel_severidad_incidente >= 3
    AND fecha_deteccion_brecha <= coalesce(p_fecha, current_date())
    AND fecha_deteccion_brecha >= add_months(coalesce(p_fecha, current_date()), -12)
""",
    "sp_historial_exposicion_usuario": """
CREATE OR REPLACE TEMPORARY FUNCTION sp_historial_exposicion_usuario(p_codigo STRING)
RETURNS TABLE (codigo_brecha STRING, nombre_tipo_dato_expuesto STRING, nombre_categoria_sensibilidad STRING,
               nombre_organizacion STRING, fecha_notificacion_usuario DATE)
RETURN
  SELECT codigo_brecha, nombre_tipo_dato_expuesto, nombre_categoria_sensibilidad, nombre_organizacion, fecha_notificacion_usuario
  FROM v_exposicion_detalle
  WHERE codigo_usuario = p_codigo
""",
}

# Breach metrics answered through the three scalar functions, one row per stored breach.
METRICS_THROUGH_FUNCTIONS = """
SELECT b.codigo_brecha,
       fn_dias_hasta_deteccion(b.id_brecha_seguridad) AS dias_hasta_deteccion,
       COALESCE(fn_usuarios_afectados_brecha(b.id_brecha_seguridad), 0) AS usuarios_afectados,
       fn_brecha_expuso_dato_critico(b.id_brecha_seguridad) AS expuso_dato_critico
FROM brecha_seguridad b
"""

CRITICAL_BREACHES_CALL = (
    "SELECT * FROM sp_brechas_criticas_ultimo_anio(DATE '{as_of}') ORDER BY usuarios_afectados DESC, codigo_brecha"
)
USER_HISTORY_CALL = (
    "SELECT * FROM sp_historial_exposicion_usuario('{code}') "
    "ORDER BY fecha_notificacion_usuario, codigo_brecha, nombre_tipo_dato_expuesto"
)


def register_routines(spark: SparkSession, model: Model) -> None:
    """Registers the ten tables, the views and the five routines in this session."""
    for name in TABLE_NAMES:
        model[name].createOrReplaceTempView(name)
    R.exposure_detail(model).createOrReplaceTempView("v_exposicion_detalle")
    R.breach_detail(model).createOrReplaceTempView("v_brecha_detalle")
    R.breach_exposure_measures(model).createOrReplaceTempView("v_brecha_medidas")
    for ddl in list(SCALAR_FUNCTIONS.values()) + list(TABLE_FUNCTIONS.values()):
        spark.sql(ddl)
