"""Surrogate keys, whole-row deduplication, CSV delivery lines and the CSV export."""

from pyspark.sql import functions as F

from breachlake.operators.keys import dedup_by_key, surrogate_keys
from breachlake.schema import FLAT_COLUMNS
from breachlake.storage.export import export_csv
import pytest


def test_surrogate_keys_are_dense_ordered_and_independent_of_partitioning(spark):
    codes = spark.range(0, 5000).select(F.format_string("US-%07d", (F.col("id") * 7919) % 100003).alias("code")).distinct()
    expected = sorted(r["code"] for r in codes.collect())
    for parts in (1, 3, 8):
        ids = surrogate_keys(codes.repartition(parts), "code", "id", partitions=parts * 2).collect()
        got = sorted((r["id"], r["code"]) for r in ids)
        assert [c for _, c in got] == expected
        assert [i for i, _ in got] == list(range(1, len(expected) + 1))


def test_surrogate_keys_start_after_stored_ids(spark):
    df = spark.createDataFrame([("b",), ("a",)], "k string")
    assert sorted((r["k"], r["id"]) for r in surrogate_keys(df, "k", "id", start=11).collect()) == [("a", 11), ("b", 12)]


def test_dedup_keeps_one_whole_row_per_key(spark):
    rows = [("k1", "x", None), ("k1", "a", "z"), ("k1", "b", "y"), ("k2", None, None)]
    df = spark.createDataFrame(rows, "k string, a string, b string")
    out = {r["k"]: (r["a"], r["b"]) for r in dedup_by_key(df, "k").collect()}
    assert out == {"k1": ("a", "z"), "k2": (None, None)}
    assert all((k,) + v in [tuple(r) for r in rows] for k, v in out.items())


def _lines(spark, rows):
    return spark.createDataFrame(rows, "archivo string, linea bigint, texto string")


def _record(**fields):
    return ",".join(fields.get(c, f"v{i}") for i, c in enumerate(FLAT_COLUMNS))


def test_csv_export_round_trip_keeps_order_and_quotes(spark, scratch):
    rows = [(f"Org {i}, \"q\"", f"BR-{i:07d}", 1000 - i) for i in range(300)]
    report = spark.createDataFrame(rows, "nombre string, codigo string, n bigint").orderBy(F.desc("n"))
    back = export_csv(report, f"{scratch}/export-test")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()]
    text = spark.read.text(f"{scratch}/export-test").collect()
    assert any('"Org 0, ""q"""' in r["value"] for r in text)


def test_dedup_by_key_on_the_extract_keeps_real_lines(spark, data_dir):
    from breachlake import jobs

    src = f"{data_dir}/sf0.01"
    flat = jobs.flat_extract(spark, src).where(F.col("codigo_usuario").isNotNull())
    kept = jobs.one_line_per_user(spark, src)
    assert kept.count() == flat.select("codigo_usuario").distinct().count()
    assert kept.exceptAll(flat).count() == 0
