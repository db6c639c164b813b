"""Runnable jobs: each takes a Spark session and the folder holding the registry's tables.

The folder holds ``sabana.parquet`` (the staged flat extract), ``sabana_lineas.parquet`` (raw
lines of a later delivery) and ``solicitudes_acceso.parquet`` (right-of-access requests).

Report jobs read the model that the lenient load publishes from that folder's extract. The
model is stored under the cluster's checkpoint folder (``spark.checkpoint.dir``) in a store keyed
by the extract's path, sizes and modification times, so it is loaded once and every later report
reads the committed version. Load jobs always write a fresh store of their own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from breachlake.errors import LoadRejected
from breachlake.operators import keys as K
from breachlake.operators import layouts as L
from breachlake.operators import normalize as N
from breachlake.operators import quality as Q
from breachlake.operators import reports as R
from breachlake.plans import load as P
from breachlake.plans import maintenance as M
from breachlake.schema import Model
from breachlake.sources.delivery import header_check, parse_delivery_lines
from breachlake.sources.flat import read_staged_flat
from breachlake.storage.export import export_csv
from breachlake.storage.store import ModelStore, checkpoint_root
from breachlake.streaming.requests import access_cases, answer_cases, keep_requests

REPORT_DATE = dt.date(2026, 9, 22)
SAMPLE_USER = "US-0000001"

# Raised when load rules or the stored layout change, so that reports load the extract anew.
RULES_VERSION = 4

COUNTS_SCHEMA = StructType([StructField("tabla", StringType()), StructField("registros", LongType())])


# --- inputs ---------------------------------------------------------------------------------


def flat_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_staged_flat(spark, f"{source_dir}/sabana.parquet")


def delivery_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/sabana_lineas.parquet")


def access_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/solicitudes_acceso.parquet")


def _fingerprint(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = [path, f"rules {RULES_VERSION}"]
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def _work_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/breachlake"


def shared_model_store(spark: SparkSession, source_dir: str) -> ModelStore:
    """The store of the model loaded from this folder's extract, loading it on first use."""
    fp = _fingerprint(spark, f"{source_dir}/sabana.parquet")
    store = ModelStore(spark, f"{_work_root(spark)}/models/{fp}")
    if store.current_version() is None:
        P.lenient_load(store, flat_extract(spark, source_dir))
    return store


def shared_appended_store(spark: SparkSession, source_dir: str) -> ModelStore:
    """The store of the extract's model (version 1) with this folder's delivery appended (version 2)."""
    sources = "-".join(_fingerprint(spark, f"{source_dir}/{name}.parquet") for name in ("sabana", "sabana_lineas"))
    store = ModelStore(spark, f"{_work_root(spark)}/models/{sources}")
    if store.current_version() is None:
        start_from_published(store, shared_model_store(spark, source_dir))
    if store.current_version() == 1:
        _append_delivery_lines(store, delivery_lines(spark, source_dir))
    return store


def published_model(spark: SparkSession, source_dir: str) -> Model:
    """The committed lenient model of this folder's extract."""
    return shared_model_store(spark, source_dir).read()


def fresh_store(spark: SparkSession, kind: str) -> ModelStore:
    """A new, empty store for one run of a load job."""
    return ModelStore(spark, f"{_work_root(spark)}/runs/{kind}-{uuid.uuid4().hex[:12]}")


# --- load jobs ------------------------------------------------------------------------------


def lenient_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the extract with the lenient rules into a new store; row count per table."""
    outcome = P.lenient_load(fresh_store(spark, "lenient"), flat_extract(spark, source_dir))
    return outcome.counts


def strict_refresh_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict full refresh of the extract on top of the published model.

    A rejected extract leaves the published version as it was; the job then reports no rows,
    and the rejection (gate and sample) is noted in the store and logged.
    """
    store = fresh_store(spark, "strict")
    start_from_published(store, shared_model_store(spark, source_dir))
    before = store.current_version()
    try:
        outcome = P.strict_full_refresh(store, flat_extract(spark, source_dir))
    except LoadRejected as rejected:
        _note_rejection(store, "strict_full_refresh", rejected)
        if store.current_version() != before:
            raise RuntimeError("a rejected load replaced the published version") from rejected
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return outcome.counts


def publish_validated_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes a validated version and returns the counts of the version readers now see."""
    store = fresh_store(spark, "publish")
    P.lenient_load(store, flat_extract(spark, source_dir))
    return P.version_counts(store)


def lenient_drop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that lenient loading left out of the exposure table, per reason."""
    return shared_model_store(spark, source_dir).read_side("drops")


def append_delivery_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends the later delivery to a copy of the published model; counts after the append."""
    store = fresh_store(spark, "append")
    start_from_published(store, shared_model_store(spark, source_dir))
    _append_delivery_lines(store, delivery_lines(spark, source_dir))
    return P.version_counts(store)


def _append_delivery_lines(store: ModelStore, lines: DataFrame) -> None:
    _require_headers(lines)
    P.append_delivery(store, parse_delivery_lines(lines))


def _deliveries(lines: DataFrame) -> list[DataFrame]:
    """The lines of each delivered file, in name order."""
    names = sorted(row[0] for row in lines.select("archivo").distinct().collect())
    return [lines.where(F.col("archivo") == name) for name in names]


def pending_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines set aside by the first load or by the delivery's append, and whether they are stored by now."""
    return P.pending_lines(shared_appended_store(spark, source_dir))


def compacted_model_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends each delivered file as a version of its own, then compacts the model."""
    store = fresh_store(spark, "compact")
    start_from_published(store, shared_model_store(spark, source_dir))
    for lines in _deliveries(delivery_lines(spark, source_dir)):
        _append_delivery_lines(store, lines)
    before = M.folder_counts(store)
    M.compact(store)
    after = M.folder_counts(store)
    folders = spark.createDataFrame([(name, before[name], after[name]) for name in before], "tabla string, carpetas_antes bigint, carpetas_despues bigint")
    return P.row_counts(store.read()).join(folders, "tabla").select("tabla", "registros", "carpetas_antes", "carpetas_despues")


def concurrent_delivery_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appends every delivered file by a load of its own, all at the same time."""
    store = fresh_store(spark, "concurrent")
    start_from_published(store, shared_model_store(spark, source_dir))
    deliveries = _deliveries(delivery_lines(spark, source_dir))
    with ThreadPoolExecutor(min(len(deliveries), 8) or 1) as loads:
        list(loads.map(lambda lines: _append_delivery_lines(ModelStore(spark, store.root), lines), deliveries))
    return P.row_counts(store.read())


def corrected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings the appended model up to the latest values of extract and delivery; what changed."""
    store = fresh_store(spark, "correct")
    start_from_published(store, shared_appended_store(spark, source_dir))
    lines = flat_extract(spark, source_dir).unionByName(delivery_records(spark, source_dir))
    return M.apply_corrections(store, lines)


def withdrawn_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Takes the extract's first file back from the appended model; what went and what stays."""
    store = fresh_store(spark, "withdraw")
    start_from_published(store, shared_appended_store(spark, source_dir))
    lines = flat_extract(spark, source_dir).unionByName(delivery_records(spark, source_dir))
    first = lines.agg(F.min("archivo")).first()[0]
    return M.withdraw_file(store, lines, first)


def erased_user_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erases the requested users from a copy of the model, then appends the delivery without them."""
    store = fresh_store(spark, "erase")
    M.copy_version(shared_model_store(spark, source_dir), store)
    erased = M.erase_users(store, access_requests(spark, source_dir))
    _append_delivery_lines(store, delivery_lines(spark, source_dir))
    return erased.join(P.version_counts(store), "tabla")


def delivery_impact_per_breach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaches that the delivery added or enlarged."""
    store = shared_appended_store(spark, source_dir)
    return R.delivery_impact(store.read(1), store.read(2))


def start_from_published(store: ModelStore, base: ModelStore) -> None:
    """Makes the base's current version the first version of ``store`` without copying data."""
    writer = store.new_version()
    for name, paths in base.manifest(base.current_version()).items():
        writer.reuse(name, paths)
    writer.commit()


def _require_headers(lines: DataFrame) -> None:
    bad = header_check(lines).where(~F.col("ok")).limit(10).collect()
    if bad:
        raise LoadRejected("csv_header_check", "files with a wrong header", [r.asDict() for r in bad])


def _note_rejection(store: ModelStore, job: str, rejected: LoadRejected) -> None:
    store.record_refusal(job, str(rejected))
    store.spark.sparkContext._jvm.org.apache.log4j.LogManager.getLogger("breachlake").warn(f"{job}: {rejected}")


def bridge_strict_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict exposure rows, one per line; a faulty extract gives none, and the store notes why."""
    flat = flat_extract(spark, source_dir)
    store = shared_model_store(spark, source_dir)
    model = store.read()
    schema = model.exposure.schema
    try:
        P.extract_gates(flat, "strict")
        return P.strict_exposures(flat, model)
    except LoadRejected as rejected:
        _note_rejection(store, "bridge_strict", rejected)
        return spark.createDataFrame([], schema)


# --- builders on the extract ----------------------------------------------------------------


def sector_catalogue(spark, source_dir):
    return published_model(spark, source_dir).sector


def country_catalogue(spark, source_dir):
    return published_model(spark, source_dir).country


def attack_vector_catalogue(spark, source_dir):
    return published_model(spark, source_dir).vector


def severity_catalogue(spark, source_dir):
    return published_model(spark, source_dir).severity


def sensitivity_catalogue(spark, source_dir):
    return published_model(spark, source_dir).sensitivity


def data_type_catalogue(spark, source_dir):
    return published_model(spark, source_dir).data_type


def organization_table(spark, source_dir):
    return published_model(spark, source_dir).organization


def breach_table(spark, source_dir):
    return published_model(spark, source_dir).breach


def user_table(spark, source_dir):
    return published_model(spark, source_dir).user


def exposure_table(spark, source_dir):
    return published_model(spark, source_dir).exposure


def quarantined_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Splits the extract into lines with faults of their own and clean ones, stores both, and
    returns the faults. The clean part is an extract that loads can read."""
    folder = f"{_work_root(spark)}/quarantine/{uuid.uuid4().hex[:12]}"
    judged = Q.with_line_faults(flat_extract(spark, source_dir))
    # Written as they come: a folder for either kind would have each task sort its whole lines first.
    judged.write.parquet(f"{folder}/juzgadas")
    stored = spark.read.parquet(f"{folder}/juzgadas")
    stored.where("size(faltas) = 0").drop("faltas").write.parquet(f"{folder}/sabana.parquet")
    aside = stored.where("size(faltas) > 0")
    aside.write.parquet(f"{folder}/apartadas.parquet")
    return aside.select("archivo", "linea", F.inline("faltas"))


def user_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense ids for every distinct user code of the extract, in code order."""
    codes = flat_extract(spark, source_dir).select("codigo_usuario").where(F.col("codigo_usuario").isNotNull()).distinct()
    return K.surrogate_keys(codes, "codigo_usuario", "id_usuario")


def one_line_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole extract line per user code."""
    flat = flat_extract(spark, source_dir).where(F.col("codigo_usuario").isNotNull())
    return K.dedup_by_key(flat, "codigo_usuario")


# --- checks ---------------------------------------------------------------------------------


def _on_flat(check):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return check(flat_extract(spark, source_dir))

    job.__doc__ = check.__doc__
    job.__name__ = check.__name__
    return job


def _on_model(check):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return check(published_model(spark, source_dir))

    job.__doc__ = check.__doc__
    job.__name__ = check.__name__
    return job


extract_null_counts = _on_flat(Q.check_not_null)
extract_width_overruns = _on_flat(Q.check_max_length)
extract_cast_failures = _on_flat(Q.cast_failures)
extract_unknown_labels = _on_flat(Q.check_label_domain)
extract_repeated_exposure_keys = _on_flat(Q.check_primary_key)
extract_shared_user_values = _on_flat(Q.check_unique)
extract_bad_hashes = _on_flat(Q.check_email_hash)
extract_conflicting_attributes = _on_flat(Q.conflicting_attributes)

model_orphan_references = _on_model(Q.check_foreign_key)
model_orphan_pairs = _on_model(Q.check_composite_foreign_key)
model_levels_out_of_range = _on_model(Q.check_level_range)
model_measures_out_of_bounds = _on_model(Q.check_measure_bounds)
model_detected_before_occurring = _on_model(Q.check_detection_order)
audit_notification_before_detection = _on_model(Q.check_notification_order)
audit_organization_mismatch = _on_model(Q.check_same_organization)
audit_breaches_without_exposure = _on_model(Q.check_breach_has_exposure)
audit_users_without_exposure = _on_model(Q.check_user_has_exposure)


def audit_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the staged extract and rows of each stored table, for a load audit."""
    return Q.check_row_counts(published_model(spark, source_dir), flat_extract(spark, source_dir))


# --- reports --------------------------------------------------------------------------------


def critical_breaches_report(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """High or critical breaches of the year up to ``as_of`` that exposed critical data."""
    return R.critical_breaches(published_model(spark, source_dir), as_of)


def user_history_report(spark: SparkSession, source_dir: str, code: str | None = SAMPLE_USER) -> DataFrame:
    """One user's exposure history (a right-of-access answer)."""
    return R.user_history(published_model(spark, source_dir), code)


def request_lookup_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.user_lookup_status(published_model(spark, source_dir), access_requests(spark, source_dir))


def request_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.access_request_histories(published_model(spark, source_dir), access_requests(spark, source_dir))


def access_request_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reads the access requests as a stream, merges each person's repeated ones into cases and answers each case once."""
    model, folder = published_model(spark, source_dir), f"{_work_root(spark)}/runs/access-requests-{uuid.uuid4().hex[:12]}"
    kept = keep_requests(spark, model, f"{source_dir}/solicitudes_acceso*.parquet", folder)
    cases = access_cases(kept, model).checkpoint()
    answer_cases(cases, model, folder)
    return cases


def request_matches_ignoring_case_and_accents(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.request_match_ci_ai(published_model(spark, source_dir), access_requests(spark, source_dir))


days_to_detection_per_breach = _on_model(R.days_to_detection)
affected_users_per_breach = _on_model(R.affected_users)
critical_data_flag_per_breach = _on_model(R.exposed_critical_data)
exposure_details = _on_model(R.exposure_detail)
breach_details = _on_model(R.breach_detail)
breaches_per_user = _on_model(R.breaches_per_user_list)
rebuilt_flat_extract = _on_model(R.rebuild_flat)
organization_exposure_volume = _on_model(R.exposure_volume_by_organization)
sector_detection_delay = _on_model(R.detection_delay_by_sector_year)
notification_lags = _on_model(R.notification_lag_distribution)
impact_cube = _on_model(R.breach_impact_cube)
data_type_pairs = _on_model(R.data_types_exposed_together)
monthly_victims = _on_model(R.new_and_repeat_victims)
attacks_repeated = _on_model(R.repeated_attacks)
affected_user_groups = _on_model(R.anonymous_release)


def breach_metrics_report(spark: SparkSession, source_dir: str, code: str | None = None) -> DataFrame:
    return R.breach_metrics(published_model(spark, source_dir), code)


def slowest_detections_report(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return R.slowest_detections(published_model(spark, source_dir), k)


def user_exposure_details(spark: SparkSession, source_dir: str, code: str | None = SAMPLE_USER) -> DataFrame:
    return R.user_exposure_detail(published_model(spark, source_dir), code)


def flat_sample_report(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    return R.flat_sample(published_model(spark, source_dir), n)


def model_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-column statistics stored with the published version."""
    return shared_model_store(spark, source_dir).read_side("statistics")


def critical_breaches_csv_export(spark: SparkSession, source_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """Writes the critical-breaches report as a CSV folder and returns it read back in order."""
    report = critical_breaches_report(spark, source_dir, as_of)
    folder = f"{_work_root(spark)}/exports/critical-breaches-{uuid.uuid4().hex[:12]}"
    return export_csv(report, folder)


# --- layouts --------------------------------------------------------------------------------


def _layout_job(writer):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        store = shared_model_store(spark, source_dir)
        folder = f"{_work_root(spark)}/layouts/{writer.__name__}-{uuid.uuid4().hex[:12]}"
        return writer(store.read().exposure, folder)

    job.__doc__ = writer.__doc__
    job.__name__ = writer.__name__
    return job


exposure_by_user = _layout_job(L.layout_by_user)
exposure_by_data_type = _layout_job(L.layout_by_data_type)
exposure_by_breach = _layout_job(L.layout_by_breach)


# --- SQL ------------------------------------------------------------------------------------


def breach_metrics_through_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registers the views and routines and answers breach metrics through the scalar functions."""
    from breachlake.plans.sql import METRICS_THROUGH_FUNCTIONS, register_routines

    register_routines(spark, published_model(spark, source_dir))
    return spark.sql(METRICS_THROUGH_FUNCTIONS)


# --- delivery files -------------------------------------------------------------------------


def delivery_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return header_check(delivery_lines(spark, source_dir))


def delivery_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_delivery_lines(delivery_lines(spark, source_dir))


