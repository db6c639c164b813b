"""Versioned storage of the model: readers always see one whole, validated version.

Layout under a store root::

    root/commits/v000001-0.json           where each table of version 1 lives; written last
    root/data/<load>/<table>/part-*       folders that one load writes
    root/data/<load>/<table>/_ranges.json smallest and largest value of each file's search column
    root/exposure_by_user/carga=<load>/   its exposures again, in folders of consecutive users
    root/refused/*.json                   what was refused, and why
    root/retired/*.json                   folders that no version names any more

A version's file may point at folders of earlier versions, so an append only writes the rows it adds.
A load prepares its folders unseen and publishes them by creating the file of the next version, which
succeeds for one load only: of two loads that extend the same version, the later one is refused with
`VersionConflict` and starts again from the version that overtook it. A load that stops halfway leaves
folders that no version names. A later revision of a version's file (``-1``, ``-2``) replaces the earlier
one; erasing users uses this to change what older versions hold.

Folders are deleted only by the run that made them. Others are listed under ``retired`` for whoever
looks after the storage. File operations go through Hadoop's API, so roots on HDFS or object stores work
the same as local folders.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import defaultdict
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlake.errors import VersionConflict
from breachlake.schema import EXPOSURE, SEARCHED, SPECS, TABLE_NAMES, USER_FOLDER, USERS_PER_FOLDER, Model, conform

BY_USER = "exposure_by_user"
#: Stored beside the tables: lines whose exposure could not be stored, those stored later, and the
#: digests of erased user codes.
SET_ASIDE, SETTLED, ERASED = "lineas_apartadas", "lineas_resueltas", "usuarios_borrados"
RANGES = "_ranges.json"
_COMMIT_RE = re.compile(r"^v(\d{6})-(\d+)\.json$")
_COMMIT_LOCK = threading.Lock()
_made_here: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs keep checkpoints and stored tables in.

    This is the cluster's ``spark.checkpoint.dir``. Where a session has none, a folder inside the
    session's warehouse directory (``spark.sql.warehouse.dir``, shared storage on a cluster) is
    set as the checkpoint folder.
    """
    sc = spark.sparkContext
    # The configured folder is stable across sessions; Spark's own checkpoint directory adds a
    # per-application subfolder, so it is only the fallback.
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_breachlake_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class _FS:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path_cls(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().toString() for s in self.fs.listStatus(self.path(p)) if s.isFile()]

    def size(self, p: str) -> int:
        return self.fs.getContentSummary(self.path(p)).getLength()

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_once(self, p: str, text: str) -> bool:
        """Creates a whole file under a new name; False if the name is taken."""
        draft = f"{p.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
        self.write_text(draft, text)
        rename = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.NONE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.path(p).toUri(), self._conf)
        try:
            # HDFS renames and checks in one step. Local disks don't, so loads of this process take turns.
            with _COMMIT_LOCK:
                context.rename(self.fs.makeQualified(self.path(draft)), self.fs.makeQualified(self.path(p)), options)
        except Py4JJavaError as error:
            self.fs.delete(self.path(draft), False)
            if "FileAlreadyExistsException" in str(error.java_exception):
                return False
            raise
        return True

    def delete(self, p: str) -> None:
        self.fs.delete(self.path(p), True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small UTF-8 file to any storage that Spark can reach."""
    _FS(spark, path).write_text(path, text)


class ModelStore:
    """A folder of model versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    # versions
    def _commits(self) -> dict[int, int]:
        """Committed versions and their newest revisions."""
        found: dict[int, int] = {}
        for path in self._fs.list_files(f"{self.root}/commits"):
            if m := _COMMIT_RE.match(path.rsplit("/", 1)[-1]):
                version, revision = int(m[1]), int(m[2])
                found[version] = max(revision, found.get(version, 0))
        return found

    def committed_versions(self) -> list[int]:
        return sorted(self._commits())

    def current_version(self) -> int | None:
        return max(self._commits(), default=None)

    def manifest(self, version: int) -> dict[str, list[str]]:
        """The stored folders of each table of a version, and of what is kept beside them."""
        return json.loads(self._fs.read_text(f"{self.root}/commits/v{version:06d}-{self._commits()[version]}.json"))

    def publish(self, version: int, locations: dict[str, list[str]]) -> None:
        """Makes a version visible; refused if another load has published it first."""
        if not self._fs.create_once(f"{self.root}/commits/v{version:06d}-0.json", json.dumps(locations, sort_keys=True)):
            raise VersionConflict(f"another load published version {version}")

    def revise(self, version: int, locations: dict[str, list[str]]) -> None:
        """Replaces what a committed version names."""
        revision = self._commits()[version] + 1
        if not self._fs.create_once(f"{self.root}/commits/v{version:06d}-{revision}.json", json.dumps(locations, sort_keys=True)):
            raise VersionConflict(f"another run revised version {version}")

    def new_version(self, base: int | None = None) -> "VersionWriter":
        """Prepares a version: the one after `base`, or the next free one for a load of its own."""
        return VersionWriter(self, base)

    # reading
    def read(self, version: int | None = None) -> Model:
        """The ten tables of a committed version (the newest by default)."""
        version = version if version is not None else self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed model version under {self.root}")
        return self.model_at(self.manifest(version))

    def model_at(self, locations: dict[str, list[str]]) -> Model:
        by_user = self.read_by_user(locations[BY_USER]) if locations.get(BY_USER) else None
        tables = {name: self.read_table_path(name, locations[name]) for name in TABLE_NAMES if name in locations}
        return Model(tables, by_user, lambda name, lowest, highest: self.read_between(name, locations[name], lowest, highest))

    def read_by_user(self, paths: list[str]) -> DataFrame:
        """The copy by user. The folders of one store are read as one table, however many loads wrote them."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in EXPOSURE.schema)
        reader = self.spark.read.schema(f"{fields}, carga string, {USER_FOLDER} bigint")
        stores = defaultdict(list)
        for path in paths:
            stores[path.rsplit("/", 1)[0]].append(path)
        return reduce(DataFrame.union, [reader.option("basePath", base).parquet(*own) for base, own in stores.items()]).drop("carga")

    def read_table_path(self, name: str, paths: str | list[str]) -> DataFrame:
        paths = [paths] if isinstance(paths, str) else list(paths)
        return self.spark.read.schema(SPECS[name].schema).parquet(*paths)

    def read_between(self, name: str, folders: list[str], lowest: object, highest: object) -> DataFrame:
        """A table's rows from the files that may hold values of its search column between two; others come along.

        Dates and codes sort as text as they do by value. A folder without noted ranges is read whole.
        """
        found = []
        for folder in folders:
            if not self._fs.exists(f"{folder}/{RANGES}"):
                found.append(folder)
                continue
            ranges = json.loads(self._fs.read_text(f"{folder}/{RANGES}"))
            found += [f"{folder}/{file}" for file, (low, high) in ranges.items() if low <= str(highest) and high >= str(lowest)]
        return self.read_table_path(name, found) if found else self.read_table_path(name, folders).where(F.lit(False))

    def read_side(self, name: str, version: int | None = None) -> DataFrame | None:
        """What a version keeps beside its tables under this name, or None."""
        version = version if version is not None else self.current_version()
        paths = self.manifest(version).get(name) if version is not None else None
        return self.spark.read.parquet(*paths) if paths else None

    # notes
    def record_refusal(self, subject: str, reason: str, sample: list | None = None) -> None:
        """Keeps a note of refused input with the store, for whoever runs the loads."""
        note = {"subject": subject, "reason": reason, "sample": sample or []}
        self._fs.write_text(f"{self.root}/refused/{uuid.uuid4()}.json", json.dumps(note, ensure_ascii=False, default=str))

    def refusals(self) -> list[dict]:
        """All notes of refused input."""
        return [json.loads(self._fs.read_text(path)) for path in self._fs.list_files(f"{self.root}/refused") if path.endswith(".json")]

    def retire(self, folders: list[str]) -> None:
        """Deletes folders that no version names any more, if this run made them; lists the others."""
        left = [folder for folder in folders if folder not in _made_here]
        for folder in set(folders) - set(left):
            self._fs.delete(folder)
            _made_here.discard(folder)
        if left:
            self._fs.write_text(f"{self.root}/retired/{uuid.uuid4()}.json", json.dumps(sorted(left)))

    def retired(self) -> list[str]:
        """Folders left for deletion by whoever looks after the storage."""
        return sorted(folder for path in self._fs.list_files(f"{self.root}/retired") for folder in json.loads(self._fs.read_text(path)))

    def size(self, folder: str) -> int:
        return self._fs.size(folder)


class VersionWriter:
    """Writes the tables of one new version; ``commit`` makes it visible."""

    def __init__(self, store: ModelStore, base: int | None):
        self.store = store
        self.base = base
        self.load = uuid.uuid4().hex
        self.path = f"{store.root}/data/{self.load}"
        self.locations: dict[str, list[str]] = {}

    def _own(self, location: str) -> str:
        _made_here.add(location)
        return location

    def write(
        self,
        name: str,
        df: DataFrame,
        sort_by: list[str] | None = None,
        partitions: int | None = None,
        base: list[str] | None = None,
    ) -> DataFrame:
        """Stores a model table under its declared schema and returns it read back.

        With ``base``, the written rows are added to the folders of an earlier version, which
        stay as they are.
        """
        spec = SPECS[name]
        out = conform(df, spec)
        if partitions:
            out = out.repartitionByRange(partitions, *(sort_by or [spec.columns[0]]))
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        location = self._own(f"{self.path}/{name}-{uuid.uuid4().hex[:8]}")
        out.write.mode("error").parquet(location)
        if name in SEARCHED:
            self._note_ranges(name, location)
        self.locations[name] = list(base or []) + [location]
        return self.store.read_table_path(name, self.locations[name])

    def _note_ranges(self, name: str, location: str) -> None:
        """Keeps the range of each file's values beside the files; one entry per file, as in a listing."""
        value = F.col(SEARCHED[name]).cast("string").alias("value")
        rows = self.store.read_table_path(name, location).select(F.col("_metadata.file_name").alias("file"), value)
        files = rows.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high")).where("low IS NOT NULL")
        self.store._fs.write_text(f"{location}/{RANGES}", json.dumps({row.file: [row.low, row.high] for row in files.collect()}))

    def write_by_user(self, exposure: DataFrame, partitions: int, base: list[str] | None = None) -> None:
        """Stores the exposures this version adds once more, arranged by user."""
        location = self._own(f"{self.store.root}/{BY_USER}/carga={uuid.uuid4().hex}")
        (
            exposure.withColumn(USER_FOLDER, F.floor(F.col("id_usuario") / USERS_PER_FOLDER))
            .repartitionByRange(partitions, "id_usuario")
            .sortWithinPartitions(USER_FOLDER, "id_usuario", "fecha_notificacion_usuario")
            .write.mode("error")
            .partitionBy(USER_FOLDER)
            .parquet(location)
        )
        self.locations[BY_USER] = list(base or []) + [location]

    def reuse(self, name: str, locations: list[str]) -> None:
        """Keeps a table of an earlier version unchanged in this one."""
        self.locations[name] = list(locations)

    def write_side(self, name: str, df: DataFrame, base: list[str] | None = None) -> DataFrame:
        """Stores what belongs beside the tables (statistics, drop counts, lines set aside)."""
        location = self._own(f"{self.path}/{name}-{uuid.uuid4().hex[:8]}")
        df.write.mode("error").parquet(location)
        self.locations[name] = list(base or []) + [location]
        return self.store.spark.read.parquet(*self.locations[name])

    def model(self) -> Model:
        return self.store.model_at(self.locations)

    def added_model(self) -> Model:
        """Only the rows this version writes (its own folders), without earlier versions'."""
        own = {n: [p for p in paths if p.startswith(self.path + "/")] for n, paths in self.locations.items()}
        return self.store.model_at({n: p for n, p in own.items() if p})

    def commit(self) -> int:
        """Publishes the version: all its tables at once, or nothing if another load was first."""
        missing = [n for n in TABLE_NAMES if n not in self.locations]
        if missing:
            raise RuntimeError(f"the new version lacks tables {missing}")
        if self.base is not None:
            self.store.publish(self.base + 1, self.locations)
            return self.base + 1
        while True:
            number = (self.store.current_version() or 0) + 1
            try:
                self.store.publish(number, self.locations)
                return number
            except VersionConflict:
                continue
