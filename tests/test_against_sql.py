"""Jobs on the sf0.01 tables against the same rules stated in plain SQL and run by DuckDB."""

import pytest

from breachlake import jobs
from breachlake.operators import normalize as N
from breachlake.operators import quality as Q
from breachlake.operators import reports as R
from breachlake.streaming.requests import ACCESS_CASES_SQL
from helpers import duck, normalised

CASES = [
    (jobs.request_lookup_status, R.USER_LOOKUP_STATUS_SQL),
    (jobs.breach_metrics_report, R.BREACH_METRICS_SQL),
    (jobs.days_to_detection_per_breach, R.DAYS_TO_DETECTION_SQL),
    (jobs.affected_users_per_breach, R.AFFECTED_USERS_SQL),
    (jobs.critical_data_flag_per_breach, R.EXPOSED_CRITICAL_DATA_SQL),
    (jobs.breaches_per_user, R.BREACHES_PER_USER_LIST_SQL),
    (jobs.rebuilt_flat_extract, R.REBUILD_FLAT_SQL),
    (jobs.breach_metrics_through_sql, R.BREACH_METRICS_SQL),
    (jobs.lenient_drop_counts, N.LENIENT_DROP_REPORT_SQL),
    (jobs.sector_catalogue, N.SECTOR_CATALOGUE_SQL),
    (jobs.country_catalogue, N.COUNTRY_CATALOGUE_SQL),
    (jobs.attack_vector_catalogue, N.ATTACK_VECTOR_CATALOGUE_SQL),
    (jobs.severity_catalogue, N.SEVERITY_CATALOGUE_SQL),
    (jobs.sensitivity_catalogue, N.SENSITIVITY_CATALOGUE_SQL),
    (jobs.data_type_catalogue, N.DATA_TYPE_CATALOGUE_SQL),
    (jobs.organization_table, N.ORGANIZATION_TABLE_SQL),
    (jobs.breach_table, N.BREACH_TABLE_SQL),
    (jobs.user_table, N.USER_TABLE_SQL),
    (jobs.exposure_table, N.EXPOSURE_TABLE_SQL),
    (jobs.user_surrogate_keys, N.USER_SURROGATE_KEYS_SQL),
    (jobs.extract_null_counts, Q.CHECK_NOT_NULL_SQL),
    (jobs.extract_width_overruns, Q.CHECK_MAX_LENGTH_SQL),
    (jobs.extract_cast_failures, Q.CAST_FAILURES_SQL),
    (jobs.extract_unknown_labels, Q.CHECK_LABEL_DOMAIN_SQL),
    (jobs.extract_repeated_exposure_keys, Q.CHECK_PRIMARY_KEY_SQL),
    (jobs.extract_shared_user_values, Q.CHECK_UNIQUE_SQL),
    (jobs.extract_bad_hashes, Q.CHECK_EMAIL_HASH_SQL),
    (jobs.extract_conflicting_attributes, Q.CONFLICTING_ATTRIBUTES_SQL),
    (jobs.model_detected_before_occurring, Q.CHECK_DETECTION_ORDER_SQL),
    (jobs.audit_notification_before_detection, Q.CHECK_NOTIFICATION_ORDER_SQL),
    (jobs.audit_organization_mismatch, Q.CHECK_SAME_ORGANIZATION_SQL),
    (jobs.audit_breaches_without_exposure, Q.CHECK_BREACH_HAS_EXPOSURE_SQL),
    (jobs.audit_users_without_exposure, Q.CHECK_USER_HAS_EXPOSURE_SQL),
    (jobs.model_orphan_references, Q.CHECK_FOREIGN_KEY_SQL),
    (jobs.audit_row_counts, Q.CHECK_ROW_COUNTS_SQL),
    (jobs.organization_exposure_volume, R.EXPOSURE_VOLUME_BY_ORGANIZATION_SQL),
    (jobs.model_orphan_pairs, Q.CHECK_COMPOSITE_FOREIGN_KEY_SQL),
    (jobs.model_levels_out_of_range, Q.CHECK_LEVEL_RANGE_SQL),
    (jobs.model_measures_out_of_bounds, Q.CHECK_MEASURE_BOUNDS_SQL),
    (jobs.request_matches_ignoring_case_and_accents, R.REQUEST_MATCH_CI_AI_SQL),
    (jobs.attacks_repeated, R.REPEATED_ATTACKS_SQL),
    (jobs.affected_user_groups, R.ANONYMOUS_RELEASE_SQL),
    (jobs.access_request_cases, ACCESS_CASES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    ours = job(spark, f"{data_dir}/sf0.01")
    theirs = duck(data_dir, "sf0.01").sql(sql)
    assert ours.columns == theirs.columns
    assert normalised(ours.collect()) == normalised(theirs.fetchall())


def test_model_checks_find_nothing_on_the_lenient_model(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    assert all(r["huerfanos"] == 0 for r in jobs.model_orphan_references(spark, src).collect())
    assert len(jobs.model_orphan_references(spark, src).collect()) == 9
    assert all(r["huerfanos"] == 0 for r in jobs.model_orphan_pairs(spark, src).collect())
    assert jobs.model_levels_out_of_range(spark, src).count() == 0
    assert jobs.model_measures_out_of_bounds(spark, src).count() == 0


def test_drop_report_laws(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    drops = {r["motivo"]: r["filas"] for r in jobs.lenient_drop_counts(spark, src).collect()}
    assert set(drops) == {"sin_clave", "sin_entidad", "repetida", "cargada"}
    assert sum(drops.values()) == jobs.flat_extract(spark, src).count()
    assert drops["cargada"] == jobs.exposure_table(spark, src).count()


def test_slowest_detections_and_sample(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    detail = jobs.breach_details(spark, src)
    top = jobs.slowest_detections_report(spark, src).collect()
    days = sorted((r["dias_hasta_deteccion"] for r in detail.collect()), reverse=True)
    assert [r["dias_hasta_deteccion"] for r in top] == days[:10]
    sample = jobs.flat_sample_report(spark, src).collect()
    keys = [(r["codigo_brecha"], r["codigo_usuario"]) for r in sample]
    assert len(sample) == 20 and keys == sorted(keys)
    first = (
        jobs.exposure_details(spark, src).select("codigo_brecha", "codigo_usuario").orderBy("codigo_brecha", "codigo_usuario").limit(20).collect()
    )
    assert keys == [tuple(r) for r in first]


def test_statistics_are_exact_for_counts_and_close_for_distinct_values(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    model = jobs.published_model(spark, src)
    stats = jobs.model_statistics(spark, src).collect()
    assert len(stats) == sum(len(model[name].columns) for name in model.tables)
    for row in stats:
        table = model[row["tabla"]]
        exact = table.select(row["columna"]).distinct().count()
        assert row["filas"] == table.count()
        assert row["nulos"] == 0
        if exact <= 1:
            assert row["distintos"] == exact
        else:
            assert abs(row["distintos"] - exact) <= 0.05 * exact


def test_detection_delay_matches_a_brute_force_computation(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    rows = jobs.sector_detection_delay(spark, src).collect()
    detail = jobs.breach_details(spark, src).collect()
    groups = {}
    for r in detail:
        groups.setdefault((r["nombre_sector_economico"], r["fecha_deteccion_brecha"].year), []).append(r["dias_hasta_deteccion"])
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r["nombre_sector_economico"], r["anio_deteccion"])])
        assert r["brechas"] == len(values)
        assert abs(r["dias_promedio"] - sum(values) / len(values)) < 1e-9
        assert values[0] <= r["dias_mediana"] <= r["dias_p90"] <= values[-1]
        below = sum(1 for v in values if v <= r["dias_mediana"])
        assert below >= len(values) * 0.5 - 1
