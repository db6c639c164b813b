"""Right-of-access requests as a stream: repeated ones of one person become a case, answered once.

The stream keeps every request that names a stored user, through Spark's own file sink, so a stopped
job resumes without losing or repeating one. Cases are formed from all requests kept so far: one that
arrives late, however late, extends a case, joins two or makes one of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachlake.operators.normalize import LENIENT_MODEL_SQL
from breachlake.operators.reports import access_request_histories
from breachlake.schema import Model

PAUSE = "30 minutes"
KEPT = "id_solicitud bigint, codigo_usuario string, id_usuario bigint, fecha_solicitud timestamp_ntz"
ANSWERS = (
    "id_solicitud bigint, codigo_usuario string, inicio timestamp_ntz, codigo_brecha string, nombre_tipo_dato_expuesto string, "
    "nombre_categoria_sensibilidad string, nombre_organizacion string, fecha_notificacion_usuario date"
)


def keep_requests(spark: SparkSession, model: Model, source: str, folder: str) -> DataFrame:
    """Reads the Parquet files of requests that are new in ``source``, then stops; returns all requests kept in ``folder``.

    Codes have to equal a stored user's, letter case and spaces included.
    """
    requests = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    known = requests.join(model.user.select("codigo_usuario", "id_usuario"), "codigo_usuario")
    stream = (
        known.select("id_solicitud", "codigo_usuario", "id_usuario", F.col("fecha_solicitud").cast("timestamp_ntz").alias("fecha_solicitud"))
        .writeStream.format("parquet")
        .option("path", f"{folder}/requests")
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    return spark.read.schema(KEPT).parquet(f"{folder}/requests")


def access_cases(requests: DataFrame, model: Model, pause: str = PAUSE) -> DataFrame:
    """Requests of one user that follow each other within ``pause``, as one row per case.

    ``id_solicitud`` is the case's smallest; ``brechas`` and ``exposiciones`` count what the user is told.
    Requests that a pause-long slot of time holds belong together anyway and are combined first, so a
    user with very many requests brings one row per slot to the search for gaps.
    """
    user = ["id_usuario", "codigo_usuario"]
    combined = [F.min("id_solicitud").alias("id_solicitud"), F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.sum("solicitudes").alias("solicitudes")]
    single = requests.select(*user, "id_solicitud", F.col("fecha_solicitud").alias("inicio"), F.col("fecha_solicitud").alias("fin"), F.lit(1).alias("solicitudes"))
    slots = single.groupBy(*user, F.window("inicio", pause).alias("slot")).agg(*combined)
    in_time = Window.partitionBy(*user).orderBy("inicio")
    starts = F.coalesce(F.col("inicio") - F.lag("fin").over(in_time) > F.expr(f"INTERVAL {pause}"), F.lit(True))
    cases = slots.withColumn("starts", starts.cast("int")).withColumn("case", F.sum("starts").over(in_time)).groupBy(*user, "case").agg(*combined)
    told = (
        model.exposures_of_users(requests)
        .groupBy("id_usuario", "id_brecha_seguridad")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("id_usuario")
        .agg(F.count(F.lit(1)).alias("brechas"), F.sum("n").alias("exposiciones"))
    )
    columns = ["id_solicitud", "codigo_usuario", "inicio", "fin", "solicitudes", "brechas", "exposiciones"]
    return cases.join(told, "id_usuario", "left").na.fill(0, ["brechas", "exposiciones"]).select(columns)


def answer_cases(cases: DataFrame, model: Model, folder: str) -> DataFrame:
    """Writes the exposure history of each case that has no answer yet; returns all answers in ``folder``.

    A case that grew since its answer keeps it. A user without exposures gets one row without a breach.
    """
    spark, path = cases.sparkSession, f"{folder}/answers"
    # An empty write makes the folder, so that the first run reads it like later ones.
    spark.createDataFrame([], ANSWERS).write.mode("append").parquet(path)
    answers = spark.read.schema(ANSWERS).parquet(path)
    answered = answers.select(F.col("codigo_usuario").alias("_code"), F.col("inicio").alias("_start")).distinct()
    same = (F.col("codigo_usuario") == F.col("_code")) & F.col("_start").between(F.col("inicio"), F.col("fin"))
    fresh = cases.join(answered, same, "left_anti").select("id_solicitud", "codigo_usuario", "inicio").checkpoint()
    histories = access_request_histories(model, fresh).drop("codigo_usuario")
    fresh.join(histories, "id_solicitud", "left").select(answers.columns).write.mode("append").parquet(path)
    return spark.read.schema(ANSWERS).parquet(path)


# --- reference SQL ---------------------------------------------------------------------------

ACCESS_CASES_SQL = LENIENT_MODEL_SQL + """,
solicitud AS (
  SELECT r.id_solicitud, u.id_usuario, u.codigo_usuario, r.fecha_solicitud AS t,
         COALESCE(r.fecha_solicitud - lag(r.fecha_solicitud) OVER w > INTERVAL 30 MINUTE, true) AS nuevo
  FROM solicitudes_acceso r JOIN usuario u ON u.codigo_usuario = r.codigo_usuario
  WINDOW w AS (PARTITION BY u.id_usuario ORDER BY r.fecha_solicitud, r.id_solicitud)
),
caso AS (SELECT *, sum(nuevo::INT) OVER (PARTITION BY id_usuario ORDER BY t, id_solicitud) AS numero FROM solicitud)
SELECT min(id_solicitud) AS id_solicitud, codigo_usuario, min(t) AS inicio, max(t) AS fin, count(*) AS solicitudes,
       (SELECT count(DISTINCT e.id_brecha_seguridad) FROM brecha_usuario_tipo_dato e WHERE e.id_usuario = caso.id_usuario) AS brechas,
       (SELECT count(*) FROM brecha_usuario_tipo_dato e WHERE e.id_usuario = caso.id_usuario) AS exposiciones
FROM caso GROUP BY id_usuario, codigo_usuario, numero
"""
