"""Per-column statistics of the model tables, refreshed after every load or layout change.

One aggregation per table gives the exact row and NULL counts and a HyperLogLog sketch of each
column's values (Apache DataSketches, ``lgConfigK`` 14: about 0.8% relative standard error,
exact for small counts). The sketches are stored with the version: an append sketches only the
rows it adds and unions them with the stored sketches, so refreshing statistics after an append
costs a scan of the delivery, not of the whole model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breachlake.schema import TABLES, Model

SKETCH_LG_K = 14


def _sketchable(df: DataFrame, c: str) -> F.Column:
    """The sketch takes int, bigint, string or binary input; other types go in as text."""
    kind = df.schema[c].dataType.simpleString()
    if kind in ("int", "bigint", "string", "binary"):
        return F.col(c)
    if kind in ("smallint", "tinyint"):
        return F.col(c).cast("int")
    return F.col(c).cast("string")


def column_sketches(model: Model, tables=TABLES) -> DataFrame:
    """``tabla``, ``columna``, ``filas``, ``nulos``, ``sketch``: one scan of each table."""
    out = None
    for spec in tables:
        df = model[spec.name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in spec.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            aggs.append(F.hll_sketch_agg(_sketchable(df, c), SKETCH_LG_K).alias(f"s_{c}"))
        per_column = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("columna"),
                        F.col(f"n_{c}").cast("bigint").alias("nulos"),
                        F.col(f"s_{c}").alias("sketch"),
                    )
                    for c in spec.columns
                ]
            )
        ).alias("_c")
        rows = (
            df.agg(*aggs)
            .select(F.lit(spec.name).alias("tabla"), F.col("_rows").cast("bigint").alias("filas"), per_column)
            .select("tabla", "_c.columna", "filas", "_c.nulos", "_c.sketch")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def merge_sketches(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Sketches of stored rows plus added rows: counts add up, value sketches are unioned."""
    return (
        stored.unionByName(added)
        .groupBy("tabla", "columna")
        .agg(
            F.sum("filas").cast("bigint").alias("filas"),
            F.sum("nulos").cast("bigint").alias("nulos"),
            F.hll_union_agg("sketch", True).alias("sketch"),
        )
    )


def statistics_from_sketches(sketches: DataFrame) -> DataFrame:
    """``tabla``, ``columna``, ``filas``, ``nulos``, ``distintos`` from stored sketches."""
    return sketches.select(
        "tabla", "columna", "filas", "nulos", F.hll_sketch_estimate("sketch").cast("double").alias("distintos")
    )


def table_statistics(model: Model, tables=TABLES) -> DataFrame:
    """``tabla``, ``columna``, ``filas``, ``nulos``, ``distintos`` for every column of every table."""
    return statistics_from_sketches(column_sketches(model, tables))
