"""Load jobs: the flat extract into a new, validated model version.

``load_model`` runs, in order:

1. extract gates (labels first, then casts, widths, hashes, unique pseudonyms and hashes,
   data-type levels; strict mode adds missing keys, repeated exposure keys, conflicting
   attributes and hashes as given);
2. the builders, parents before children, each table written to the new version and read back
   before its children are built, which also cuts the lineage of the next step;
3. model gates on the written version (keys, uniqueness, references, levels, bounds, detection
   order, hashes, NULLs, catalogue size);
4. drop counts and statistics, stored with the version;
5. the commit marker. Until then no reader sees anything of this load.

With a base version (``append``), only absent natural keys are added; the stored folders are
referenced by the new version's manifest instead of being copied.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breachlake.errors import LoadRejected, VersionConflict
from breachlake.operators import normalize as N
from breachlake.operators import quality as Q
from breachlake.operators.pending import LINE_ID, lines_set_aside, lines_to_retry, pending_report, waiting_lines
from breachlake.operators.statistics import column_sketches, merge_sketches, statistics_from_sketches
from breachlake.schema import EXPOSURE, SEARCHED, TABLES, TABLE_NAMES, Model
from breachlake.storage.store import BY_USER, ERASED, SET_ASIDE, SETTLED, ModelStore, checkpoint_root

CATALOGUE_LIMIT = 32767  # ids of catalogues are smallint
#: Extract lines for each file of a stored table, so that a small delivery doesn't write hundreds of them.
LINES_PER_FILE = 20_000

# The exposure table is stored clustered by breach and ordered by user and data type, which
# serves per-breach counts and joins (see ``operators.layouts``).
EXPOSURE_ORDER = ["id_brecha_seguridad", "id_usuario", "id_tipo_dato_expuesto"]


@dataclass
class LoadOutcome:
    version: int
    model: Model
    counts: DataFrame
    drops: DataFrame | None
    statistics: DataFrame


def _gate(df: DataFrame, gate: str, message: str, sample: int = 10) -> None:
    _run_gates([(gate, message, df)], sample)


def _run_gates(checks: list[tuple[str, str, DataFrame]], sample: int = 10) -> None:
    """Runs several gates as one Spark job and raises for the first one (in list order) that fails.

    Each gate contributes at most ``sample`` violations as JSON text, so what reaches the driver
    is bounded whatever the input size; the gates' scans and shuffles run as parallel stages of
    one job instead of one job each.
    """
    parts = [
        df.select(F.lit(i).alias("_gate"), F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("_row")).limit(sample)
        for i, (_, _, df) in enumerate(checks)
    ]
    found = reduce(DataFrame.unionByName, parts).collect()
    if found:
        first = min(r["_gate"] for r in found)
        gate, message, _ = checks[first]
        raise LoadRejected(gate, message, [r["_row"] for r in found if r["_gate"] == first])


def extract_values(flat: DataFrame) -> N.ExtractValues:
    """The extract's distinct organisations, breaches, users and data types, stored for reuse."""
    checkpoint_root(flat.sparkSession)
    names = list(N.VALUE_COLUMNS)
    stored = _in_parallel(*(lambda c=N.VALUE_COLUMNS[name]: flat.select(c).distinct().checkpoint() for name in names))
    return N.ExtractValues(**dict(zip(names, stored, strict=True)))


def extract_gates(flat: DataFrame, mode: str = "lenient", values: N.ExtractValues | None = None) -> None:
    """Refuses an extract that no model may be built from; strict mode refuses any fault.

    Row-level counters are taken first, all other gates run as one job; unknown labels come first in the
    report and are listed in full.
    With ``values``, each combination of an entity's attributes is judged once and only notification
    dates are read line by line; a refused extract is judged again in full, to count its faulty lines.
    """
    parts = [flat]
    if values:
        parts = [values.organizations, values.breaches, values.users, values.data_types, flat.select("fecha_notificacion_usuario")]
    found = reduce(DataFrame.unionByName, [Q.profile_violations(Q.extract_profile(part)) for part in parts])
    failed = {row.gate for row in found.collect()}

    def profile_gate(name: str, message: str, gate: str) -> list[tuple[str, str, DataFrame]]:
        return [(name, message, found.where(F.col("gate") == gate).select("columna", "detalle"))] if gate in failed else []

    labelled = [values.breaches, values.data_types] if values else [flat]
    checks = [("check_label_domain", "unknown labels", Q.check_label_domain(rows).where("etiquetas IS NOT NULL")) for rows in labelled]
    if mode == "strict":
        checks += [
            ("missing_keys", "lines without organisation, breach or user", Q.missing_keys(flat)),
            ("check_primary_key", "exposure key on more than one line", Q.check_primary_key(flat)),
            ("check_email_hash", "hash not 32 lower-case hex digits", Q.check_email_hash(flat)),
            ("conflicting_attributes", "key with conflicting attributes", Q.conflicting_attributes(flat)),
        ]
    checks += [
        *profile_gate("cast_failures", "values that do not parse", "cast"),
        *profile_gate("check_measure_bounds", "size, records or cost out of bounds", "bound"),
        *profile_gate("check_detection_order", "detected before occurring", "order"),
        *profile_gate("check_max_length", "values over their width", "len"),
        *profile_gate("check_email_hash", "hashes not 32 hex digits", "hash"),
        ("check_unique", "pseudonym or hash claimed by two user codes", Q.check_unique(values.users if values else flat)),
        ("dim_data_type", "data type with two sensitivity levels", Q.data_type_conflicts(values.data_types if values else flat)),
    ]
    try:
        _run_gates(checks)
    except LoadRejected:
        if values:
            extract_gates(flat, mode)
        raise


def model_gates(model: Model, added: Model | None = None) -> None:
    """Every declared constraint of the ten tables, on the stored rows, as one job.

    With ``added`` (the rows an append writes), row-level constraints are checked on those rows
    only and keys and references on those rows against the whole model, so the cost of an
    append follows the size of the delivery rather than of the stored model.
    """
    rows = added or model
    checks = []
    for spec in TABLES:
        if spec.catalogue:
            oversized = model[spec.name].agg(F.count(F.lit(1)).alias("filas")).where(F.col("filas") > CATALOGUE_LIMIT)
            checks.append(("catalogue_size", f"{spec.name} has more rows than its ids allow", oversized))
        touching = added[spec.name] if added is not None else None
        for cols in (spec.primary_key,) + spec.unique:
            checks.append(("check_unique", f"{spec.name}{cols} repeats", Q.duplicate_keys(model[spec.name], cols, touching)))
    checks += [
        ("check_not_null", "NULL in a NOT NULL column", Q.model_not_null(rows).where("nulos > 0")),
        ("check_foreign_key", "orphan references", Q.check_foreign_key(model, added).where("huerfanos > 0")),
        (
            "check_composite_foreign_key",
            "orphan pairs",
            Q.check_composite_foreign_key(model, added).where("huerfanos > 0"),
        ),
        ("check_level_range", "level outside 1 to 4", Q.check_level_range(rows)),
        ("check_measure_bounds", "measure out of bounds", Q.check_measure_bounds(rows)),
        ("check_detection_order", "detected before occurring", Q.check_detection_order(rows)),
        ("check_email_hash", "stored hash not 32 lower-case hex digits", Q.check_stored_hash(rows)),
    ]
    _run_gates(checks)


def row_counts(model: Model) -> DataFrame:
    """``tabla``, ``registros``: one row per model table."""
    out = None
    for name in TABLE_NAMES:
        row = model[name].agg(F.count(F.lit(1)).alias("registros")).select(F.lit(name).alias("tabla"), "registros")
        out = row if out is None else out.unionByName(row)
    return out


def strict_exposures(flat: DataFrame, model: Model) -> DataFrame:
    """One exposure per line by the strict rules; a line that names anything unknown or of another
    organisation rejects the extract. The lines are resolved once and stored for all gates."""
    checkpoint_root(flat.sparkSession)
    rows = N.bridge_strict_rows(flat, model.breach, model.user, model.data_type).checkpoint()
    org_names = model.organization.select(F.col("id_organizacion"), F.col("nombre_organizacion").alias("_b_name"))
    unknown = F.col("id_brecha_seguridad").isNull() | F.col("id_usuario").isNull() | F.col("id_tipo_dato_expuesto").isNull()
    _run_gates(
        [
            ("bridge_strict", "line naming an unknown breach, user or data type", rows.where(unknown).select("archivo", "linea")),
            ("bridge_strict", "user in another organisation", rows.where(F.col("_user_org") != F.col("id_organizacion")).select("archivo", "linea")),
            (
                "bridge_strict",
                "line organisation differs from the breach's",
                rows.join(org_names, "id_organizacion").where(F.col("nombre_organizacion") != F.col("_b_name")).select("archivo", "linea"),
            ),
        ]
    )
    return rows.select(*EXPOSURE.columns)


def user_digest(code: str = "codigo_usuario") -> Column:
    """What the store remembers of an erased user's code."""
    return F.sha2(F.col(code), 256)


def without_erased(lines: DataFrame, erased: DataFrame | None) -> DataFrame:
    """Lines that name no erased user."""
    return lines if erased is None else lines.join(erased, user_digest() == F.col("huella_usuario"), "left_anti")


def load_model(
    store: ModelStore,
    flat: DataFrame,
    mode: str = "lenient",
    append: bool = False,
    partitions: int | None = None,
    keep_ids: bool = False,
) -> LoadOutcome:
    """Builds, validates and publishes one model version from the staged extract.

    With ``keep_ids``, a load from scratch gives keys of the current version the ids they have there.
    An append also loads the lines set aside earlier that the delivery may complete. Users erased from
    the store stay out of it, whatever an extract says of them.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = flat.sparkSession
    checkpoint_root(spark)
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = partitions or min(most, 1 + flat.count() // LINES_PER_FILE)
    newest = store.current_version()
    if (append or keep_ids) and newest is None:
        raise FileNotFoundError("there is no committed model version to extend")
    earlier = store.read(newest) if keep_ids else None
    manifest = store.manifest(newest) if append else {}
    base = store.model_at(manifest) if append else None
    erased = store.read_side(ERASED, newest)
    writer = store.new_version(newest if append or keep_ids else None)
    if erased is not None:
        writer.reuse(ERASED, store.manifest(newest)[ERASED])

    aside = spark.read.parquet(*manifest[SET_ASIDE]) if manifest.get(SET_ASIDE) else None
    settled = spark.read.parquet(*manifest[SETTLED]) if manifest.get(SETTLED) else None
    retried = None
    if aside is not None:
        retried = lines_to_retry(waiting_lines(aside, settled), flat, base).checkpoint()
        flat = flat.unionByName(retried.select(flat.columns)).checkpoint()

    values = extract_values(flat)
    extract_gates(flat, mode, values)

    def put(name: str, fresh: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        return writer.write(name, fresh, sort_by=sort_by, partitions=parts if sort_by else None, base=manifest.get(name))

    def old(name: str) -> N.Existing:
        if earlier is not None:
            return N.EarlierIds(earlier[name])
        return base[name] if base is not None else None

    # Tables of one level depend only on earlier levels, so their jobs run concurrently.
    sector, country, vector, severity, sensitivity = _in_parallel(
        lambda: put("sector_economico", N.dim_sector(values.organizations, old("sector_economico"))),
        lambda: put("pais", N.dim_country(values.countries, old("pais"))),
        lambda: put("vector_ataque", N.dim_attack_vector(values.breaches, old("vector_ataque"))),
        lambda: put("severidad_incidente", N.dim_severity(values.breaches, old("severidad_incidente"))),
        lambda: put("categoria_sensibilidad", N.dim_sensitivity(values.data_types, old("categoria_sensibilidad"))),
    )
    data_type, organization = _in_parallel(
        lambda: put("tipo_dato_expuesto", N.dim_data_type(values.data_types, sensitivity, old("tipo_dato_expuesto"))),
        lambda: put("organizacion", N.entity_organization(values.organizations, sector, country, old("organizacion"))),
    )
    breach, user = _in_parallel(
        lambda: put("brecha_seguridad", N.entity_breach(values.breaches, organization, vector, severity, old("brecha_seguridad")), [SEARCHED["brecha_seguridad"]]),
        lambda: put("usuario", N.entity_user(without_erased(values.users, erased), organization, country, old("usuario"))),
    )

    # Stored before use: the gate, the drop report, the lines set aside and the table all read it.
    lines = without_erased(flat, erased)
    resolved = N.resolve_exposures(
        N.exposure_groups(lines, organization), breach, user, data_type, organization, narrow=base is not None
    ).checkpoint()
    rows = resolved.where("_kept").select(*EXPOSURE.columns)
    if base is not None:
        rows = N.append_new_keys(base.exposure, rows, list(EXPOSURE.primary_key))

    def set_aside() -> None:
        """Keeps new lines without an exposure, and notes which earlier ones have theirs now."""
        left = lines_set_aside(lines, resolved)
        if aside is None:
            writer.write_side(SET_ASIDE, left)
            return
        left = left.checkpoint()
        writer.write_side(SET_ASIDE, left.join(aside, LINE_ID, "left_anti"), manifest[SET_ASIDE])
        writer.write_side(SETTLED, retried.join(left, LINE_ID, "left_anti").select(LINE_ID), manifest.get(SETTLED))

    _, drops, _, _ = _in_parallel(
        lambda: _gate(
            resolved.where(F.col("_kept") & (F.col("_bad_dates") > 0)).select(*N.EXPOSURE_KEY, "_bad_dates"),
            "bridge_lenient",
            "kept line with a missing or unparsable notification date",
        ),
        lambda: None if append else writer.write_side("drops", N.lenient_drop_report(lines, resolved)),
        lambda: put("brecha_usuario_tipo_dato", rows, sort_by=EXPOSURE_ORDER),
        set_aside,
    )

    model = writer.model()
    if mode == "strict":
        strict_exposures(lines, model)
    # Statistics and counts are stored in the uncommitted version while the gates run; only a
    # passing run reaches the commit.
    new_rows = writer.added_model()
    added = new_rows if base is not None else None

    def refresh_statistics() -> DataFrame:
        if added is None or "sketches" not in manifest:
            sketches = column_sketches(model)
        else:
            sketches = merge_sketches(spark.read.parquet(*manifest["sketches"]), column_sketches(added))
        sketches = writer.write_side("sketches", sketches)
        return writer.write_side("statistics", statistics_from_sketches(sketches))

    def refresh_counts() -> DataFrame:
        counts = row_counts(new_rows)
        if added is not None:
            stored = spark.read.parquet(*manifest["counts"]) if "counts" in manifest else row_counts(base)
            counts = stored.unionByName(counts).groupBy("tabla").agg(F.sum("registros").alias("registros"))
        return writer.write_side("counts", counts)

    # A base version without the copy by user gets a whole one.
    stored_by_user = manifest.get(BY_USER)
    uncopied = model.exposure if base is not None and stored_by_user is None else new_rows.exposure
    _, _, statistics, counts = _in_parallel(
        lambda: writer.write_by_user(uncopied, parts, stored_by_user),
        lambda: model_gates(model, added),
        refresh_statistics,
        refresh_counts,
    )
    version = writer.commit()
    return LoadOutcome(version, writer.model(), counts, drops, statistics)


def _in_parallel(*tasks):
    """Runs independent Spark jobs from driver threads; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def lenient_load(store: ModelStore, flat: DataFrame) -> LoadOutcome:
    """Loads an extract with the lenient rules: repeats collapse, unresolvable lines are dropped."""
    return load_model(store, flat, "lenient")


def strict_full_refresh(store: ModelStore, flat: DataFrame) -> LoadOutcome:
    """Replaces the whole model from a faultless extract; any fault rejects the load.

    A new version is built from scratch with ids restarting at 1; the previous version stays
    readable until the new one commits, and stays untouched if it does not.
    """
    return load_model(store, flat, "strict")


def append_delivery(store: ModelStore, flat: DataFrame) -> LoadOutcome:
    """Adds a later delivery to the current version: only absent keys, stored rows unchanged.

    Several appends may run at once. One that another overtakes starts again from the version that the
    other published, so each is stored whole, once, and on top of all versions before it.
    """
    checkpoint_root(flat.sparkSession)
    flat = flat.checkpoint()
    while True:
        try:
            return load_model(store, flat, "lenient", append=True)
        except VersionConflict:
            continue


def version_counts(store: ModelStore, version: int | None = None) -> DataFrame:
    """Row counts of a committed version, as stored with it."""
    return store.read_side("counts", version)


def pending_lines(store: ModelStore) -> DataFrame:
    """Every line that a load set aside: ``archivo``, ``linea``, ``motivo`` and whether a later
    delivery completed it."""
    return pending_report(store.read_side(SET_ASIDE), store.read_side(SETTLED))


__all__ = [
    "LoadOutcome",
    "append_delivery",
    "extract_gates",
    "lenient_load",
    "load_model",
    "model_gates",
    "pending_lines",
    "row_counts",
    "strict_full_refresh",
    "version_counts",
]
