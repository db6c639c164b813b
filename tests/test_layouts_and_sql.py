"""Stored layouts return the same rows and prune; SQL routines agree with DataFrame forms."""

import uuid

from pyspark.sql import functions as F

from breachlake import jobs
from breachlake.operators import layouts as L
from breachlake.operators import reports as R
from breachlake.plans.sql import CRITICAL_BREACHES_CALL, USER_HISTORY_CALL, register_routines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layouts_hold_the_same_rows_and_reports_agree(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.01"
    model = jobs.published_model(spark, src)
    plain = sorted(model.exposure.collect())
    report = [tuple(r) for r in R.critical_breaches(model, "2026-09-22").collect()]
    history = [tuple(r) for r in R.user_history(model, "US-0000001").collect()]
    for writer in (L.layout_by_breach, L.layout_by_user, L.layout_by_data_type):
        copy = writer(model.exposure, f"{scratch}/layout-{uuid.uuid4().hex[:8]}")
        assert sorted(copy.collect()) == plain
        on_copy = model.with_table("brecha_usuario_tipo_dato", copy)
        assert [tuple(r) for r in R.critical_breaches(on_copy, "2026-09-22").collect()] == report
        assert [tuple(r) for r in R.user_history(on_copy, "US-0000001").collect()] == history


def test_layout_pruning_is_visible_in_plans(spark, data_dir, scratch):
    model = jobs.published_model(spark, f"{data_dir}/sf0.01")
    by_user = L.layout_by_user(model.exposure, f"{scratch}/by-user-{uuid.uuid4().hex[:8]}")
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        plan = _plan(by_user.where(F.col("id_usuario") == 7))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of" in plan
    by_type = L.layout_by_data_type(model.exposure, f"{scratch}/by-type-{uuid.uuid4().hex[:8]}")
    critical = R.critical_types(model)
    joined = by_type.join(critical, "id_tipo_dato_expuesto", "left_semi")
    joined.collect()
    assert "dynamicpruning" in joined._jdf.queryExecution().executedPlan().toString().lower() or "PartitionFilters: [isnotnull(id_tipo_dato_expuesto" in _plan(joined)
    split = model.with_table("brecha_usuario_tipo_dato", by_type)
    for report in (R.exposed_critical_data(split), R.critical_breaches(split, "2026-09-22")):
        report.collect()
        assert "dynamicpruning" in _plan(report).lower()
    by_breach = L.layout_by_breach(model.exposure, f"{scratch}/by-breach-{uuid.uuid4().hex[:8]}")
    counts = by_breach.groupBy("id_brecha_seguridad").agg(F.count_distinct("id_usuario"))
    assert "Exchange" not in _plan(counts)


def test_sql_routines_agree_with_dataframes(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    model = jobs.published_model(spark, src)
    register_routines(spark, model)
    assert sorted(jobs.breach_metrics_through_sql(spark, src).collect()) == sorted(R.breach_metrics(model).collect())
    sql_report = spark.sql(CRITICAL_BREACHES_CALL.format(as_of="2026-09-22")).collect()
    assert [tuple(r) for r in sql_report] == [tuple(r) for r in R.critical_breaches(model, "2026-09-22").collect()]
    sql_history = spark.sql(USER_HISTORY_CALL.format(code="US-0000001")).collect()
    assert [tuple(r) for r in sql_history] == [tuple(r) for r in R.user_history(model, "US-0000001").collect()]
    assert spark.table("v_brecha_detalle").count() == model.breach.count()
    assert spark.table("v_exposicion_detalle").count() == model.exposure.count()


def test_reports_run_without_python_evaluation(spark, data_dir):
    model = jobs.published_model(spark, f"{data_dir}/sf0.01")
    for df in (R.critical_breaches(model, "2026-09-22"), R.exposure_detail(model), R.breach_metrics(model)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan
