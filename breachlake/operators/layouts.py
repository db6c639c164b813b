"""Stored copies of the exposure table arranged for the reports' access paths.

* ``layout_by_breach``: bucketed by breach id and sorted by breach, user and data type, so
  per-breach counts and joins on the breach id read the buckets without a shuffle.
* ``layout_by_user``: bucketed by user id and sorted by user, organisation and date; a filter
  on one user id reads only that id's bucket files (bucket pruning).
* ``layout_by_data_type``: partitioned by data type id; a join with the critical types reads
  only their folders (dynamic partition pruning).

Bucketed copies are registered as tables of the session catalogue over the given folder. Each task
writes one bucket; a breach or user with more rows than an even share is dealt out over several tasks,
which write further files of the same bucket. Each copy's column statistics are refreshed and stored
beside it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.operators.statistics import table_statistics
from breachlake.schema import EXPOSURE, Model, conform


def _refresh_statistics(copy: DataFrame, folder: str) -> None:
    """Stores the copy's column statistics beside it (``_statistics``, ignored by table scans)."""
    table_statistics(Model({EXPOSURE.name: copy}), [EXPOSURE]).write.mode("error").parquet(f"{folder}/_statistics")


def _table_name(folder: str, prefix: str) -> str:
    tail = re.sub(r"[^0-9A-Za-z_]", "_", folder.rstrip("/").rsplit("/", 1)[-1])
    return f"{prefix}_{tail}".lower()


def _buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _dealt_out(exposure: DataFrame, bucket_col: str, buckets: int) -> DataFrame:
    """Rows in one partition per bucket, heavy keys in several.

    At most `buckets` keys can have more than an even share of the rows, so their list is broadcast. Each
    further slice of such a key goes to a neighbouring partition of the second half, apart from the
    partitions of whole buckets.
    """
    share = max(1, -(-exposure.count() // buckets))
    heavy = exposure.groupBy(F.col(bucket_col).alias("_key")).count().where(F.col("count") > share).select("_key", F.ceil(F.col("count") / share).alias("_slices"))
    bucket = F.pmod(F.hash(bucket_col), F.lit(buckets))
    slice_ = F.pmod(F.xxhash64(*EXPOSURE.primary_key), F.coalesce("_slices", F.lit(1)))
    place = F.when(slice_ == 0, bucket).otherwise(buckets + F.pmod(bucket + slice_, F.lit(buckets)))
    joined = exposure.join(F.broadcast(heavy), F.col(bucket_col) == F.col("_key"), "left")
    return joined.repartitionById(2 * buckets, place.cast("int")).select(*exposure.columns)


def _bucketed(exposure: DataFrame, folder: str, prefix: str, bucket_col: str, sort_cols: list[str], buckets: int | None) -> DataFrame:
    spark = exposure.sparkSession
    n = buckets or _buckets(exposure)
    name = _table_name(folder, prefix)
    (
        _dealt_out(conform(exposure, EXPOSURE), bucket_col, n)
        .write.bucketBy(n, bucket_col)
        .sortBy(*sort_cols)
        .option("path", folder)
        .mode("error")
        .saveAsTable(name)
    )
    copy = spark.table(name)
    _refresh_statistics(copy, folder)
    return copy


def layout_by_breach(exposure: DataFrame, folder: str, buckets: int | None = None) -> DataFrame:
    """Copy bucketed and ordered by breach; returns the copy read back."""
    return _bucketed(
        exposure, folder, "exposure_by_breach", "id_brecha_seguridad",
        ["id_brecha_seguridad", "id_usuario", "id_tipo_dato_expuesto"], buckets,
    )


def layout_by_user(exposure: DataFrame, folder: str, buckets: int | None = None) -> DataFrame:
    """Copy bucketed by user, ordered by user, organisation and notification date."""
    return _bucketed(
        exposure, folder, "exposure_by_user", "id_usuario",
        ["id_usuario", "id_organizacion", "fecha_notificacion_usuario"], buckets,
    )


def layout_by_data_type(exposure: DataFrame, folder: str) -> DataFrame:
    """Copy split into one folder per data type id; returns the copy read back."""
    (
        conform(exposure, EXPOSURE)
        .repartition("id_tipo_dato_expuesto", "id_brecha_seguridad")
        .write.partitionBy("id_tipo_dato_expuesto")
        .mode("error")
        .parquet(folder)
    )
    spark = exposure.sparkSession
    copy = spark.read.schema(EXPOSURE.schema).parquet(folder).select(*EXPOSURE.columns)
    _refresh_statistics(copy, folder)
    return copy
