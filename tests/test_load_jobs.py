"""Registered load jobs on a small extract: strict jobs refuse it and say why, others publish."""

from breachlake import jobs


def test_strict_jobs_return_nothing_and_note_the_refusal(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    assert jobs.strict_refresh_counts(spark, src).count() == 0
    assert jobs.bridge_strict_rows(spark, src).count() == 0
    notes = jobs.shared_model_store(spark, src).refusals()
    assert notes and notes[-1]["subject"] == "bridge_strict" and "check" in notes[-1]["reason"] or "missing_keys" in notes[-1]["reason"]


def test_quarantine_splits_the_extract(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    faults = jobs.quarantined_lines(spark, src)
    lines = jobs.flat_extract(spark, src)
    assert not any("limpia=" in file for file in faults.inputFiles())  # folders by kind would need a sort of whole lines
    folder = faults.inputFiles()[0].split("/juzgadas")[0]
    clean, aside = spark.read.parquet(f"{folder}/sabana.parquet"), spark.read.parquet(f"{folder}/apartadas.parquet")
    assert clean.columns == lines.columns and aside.count() == faults.select("archivo", "linea").distinct().count() > 0
    assert sorted(clean.union(aside.drop("faltas")).select("archivo", "linea").collect()) == sorted(lines.select("archivo", "linea").collect())


def test_publish_and_export_jobs(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    published = {r.tabla: r.registros for r in jobs.publish_validated_counts(spark, src).collect()}
    assert published == {r.tabla: r.registros for r in jobs.lenient_load_counts(spark, src).collect()}
    assert jobs.critical_breaches_csv_export(spark, src).collect() == jobs.critical_breaches_report(spark, src).collect()
