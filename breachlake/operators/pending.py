"""Lines whose exposure could not be stored: set aside, tried again with later deliveries, settled.

A line is set aside with all its values if it misses a key (``sin_clave``) or if its breach, user or data
type is not stored, or not under the line's organisation (``sin_entidad``). A line without a key can never
be stored. Any other one can once a delivery completes what it names, so appends load such lines again
together with the delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.operators.normalize import LINE_KEYS
from breachlake.schema import FLAT_COLUMNS, Model

#: A line's file and number, with a fingerprint of its values in case a file of the same name comes again.
LINE_ID = ["archivo", "linea", "huella"]
#: Different hashes by which lines without an exposure are looked for.
KEY_HASHES = 1 << 21


def _fingerprint() -> Column:
    return F.xxhash64(*(F.coalesce(F.col(c), F.lit("\0")) for c in FLAT_COLUMNS))


def lines_set_aside(flat: DataFrame, resolved: DataFrame) -> DataFrame:
    """The extract's lines that have no stored exposure: all values, ``huella`` and ``motivo``.

    ``resolved`` is ``resolve_exposures`` over the same lines. Few lines are set aside, so the others are
    sorted out before any join that moves whole lines: by a broadcast list of their keys' hashes, which
    holds ``KEY_HASHES`` numbers at most. Lines that only share a hash go in the exact join after it.
    """
    missing = F.lit(False)
    for c in LINE_KEYS:
        missing = missing | F.col(c).isNull()
    unresolved = resolved.where(~F.col("_kept")).select(*LINE_KEYS, F.lit(True).alias("_unresolved"))
    key_hash = F.pmod(F.xxhash64(*LINE_KEYS), F.lit(KEY_HASHES))
    hashes = unresolved.select(key_hash.alias("_hash")).distinct()
    likely = flat.join(F.broadcast(hashes), key_hash == F.col("_hash"), "left").where(missing | F.col("_hash").isNotNull())
    aside = likely.join(unresolved, LINE_KEYS, "left").where(missing | F.col("_unresolved"))
    return aside.select(*flat.columns, _fingerprint().alias("huella"), F.when(missing, "sin_clave").otherwise("sin_entidad").alias("motivo"))


def waiting_lines(aside: DataFrame, settled: DataFrame | None) -> DataFrame:
    """Lines set aside that are still without an exposure."""
    return aside if settled is None else aside.join(settled, LINE_ID, "left_anti")


def lines_to_retry(waiting: DataFrame, delivery: DataFrame, stored: Model) -> DataFrame:
    """Waiting lines that the delivery may complete.

    They name a breach or user of the delivery, or an organisation or data type that only it brings.
    """
    new_organizations = delivery.select("nombre_organizacion").join(stored.organization, "nombre_organizacion", "left_anti")
    types = stored.data_type.select(F.col("nombre_tipo_dato_expuesto").alias("tipo_dato_expuesto"))
    new_types = delivery.select("tipo_dato_expuesto").join(F.broadcast(types), "tipo_dato_expuesto", "left_anti")
    touched, found = waiting.where("motivo = 'sin_entidad'"), F.lit(False)
    for names in (delivery.select("codigo_brecha"), delivery.select("codigo_usuario"), new_organizations, new_types):
        (key,) = names.columns
        touched = touched.join(names.distinct().withColumn(f"_by_{key}", F.lit(True)), key, "left")
        found = found | F.coalesce(F.col(f"_by_{key}"), F.lit(False))
    return touched.where(found).select(waiting.columns)


def pending_report(aside: DataFrame, settled: DataFrame | None) -> DataFrame:
    """``archivo``, ``linea``, ``motivo`` of every line ever set aside, and whether it was stored later."""
    lines = aside.select(*LINE_ID, "motivo")
    if settled is None:
        return lines.select("archivo", "linea", "motivo", F.lit(False).alias("resuelta"))
    done = settled.select(*LINE_ID, F.lit(True).alias("_done"))
    return lines.join(done, LINE_ID, "left").select("archivo", "linea", "motivo", F.coalesce("_done", F.lit(False)).alias("resuelta"))
