"""Append-only Parquet tables.

A table is the base file ``<base_dir>/<name>.parquet`` (the data as delivered)
plus every batch a load has appended, kept as ``<write_dir>/<name>/batch=<id>/``.
Loads never update or delete, so appending a new batch folder is the whole write
path: each batch is committed by Spark's file commit protocol, readers see the
base and all batches with the marker of a finished write (``_SUCCESS``), and a load that stopped half way is finished by
running it again, because every load recomputes its delta against what is stored.

Upkeep replaces whole tables instead (``replace``): their new contents are written beside the
old ones, and count from the moment a manifest names them all.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitgrid import schemas
from remitgrid.operators.partitioning import spread

# Folder of replaced tables in the store's write folder.
VERSIONS = "_versions"

STORE_DIR_CONF = "spark.remitgrid.store.dir"

# Tables that exist only as batches the loads append (never delivered).
STORE_OWNED_TABLES = frozenset({"rejected_row"})

# Raw inputs whose rows each need parsing or title-casing; a store can spread them
# over the cluster when they are read from too few files.
FEED_TABLES = frozenset({"bank_sheet", "branch_sheet", "provider_response"})


def store_root(spark: SparkSession) -> str:
    """Shared folder for appended batches and staging files.

    Taken from ``spark.remitgrid.store.dir`` when set, else from the cluster's
    ``spark.checkpoint.dir``. Only a session on one machine may leave both unset; it
    then uses the warehouse folder.
    """
    explicit = spark.conf.get(STORE_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.conf.get("spark.master", "").startswith("local["):
            raise ValueError(f"set {STORE_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
        shared = spark.conf.get("spark.sql.warehouse.dir")
    return shared.rstrip("/") + "/remitgrid"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def new_batch_id() -> str:
    """A new batch id: the time of day and a random suffix, so ids sort by time."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Reads tables as base plus appended batches and appends new batches."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        write_dir: str,
        fed_tables: frozenset[str] = frozenset(),
        spread_feeds: bool = False,
    ):
        """``fed_tables`` are tables that start empty and grow only by appends here,
        such as a feed that a stream lands batch by batch. ``spread_feeds`` shuffles raw
        feeds that arrive in fewer pieces than the cluster has cores; leave it off for
        feeds of many files."""
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.write_dir = write_dir.rstrip("/")
        self.fed_tables = fed_tables
        self.spread_feeds = spread_feeds
        self._staged: list[str] = []
        # One entry per batch this store appended: table, batch id, path, rows.
        self.batches: list[dict] = []
        # Folders found missing are remembered, so each is looked for once; a
        # table gains its batch folder only through ``append`` (one writer per table).
        self._missing: set[str] = set()
        self._manifests: dict[str, dict] = {}

    @classmethod
    def fresh(
        cls, spark: SparkSession, base_dir: str, fed_tables: frozenset[str] = frozenset(), spread_feeds: bool = False
    ) -> "TableStore":
        """A store over ``base_dir`` whose appends go to a new, empty run folder."""
        store = cls(spark, base_dir, f"{store_root(spark)}/run-{new_batch_id()}", fed_tables, spread_feeds)
        store._missing.update(f"{store.write_dir}/{name}" for name in [*schemas.TABLES, VERSIONS])
        return store

    def schema(self, name: str) -> StructType:
        return schemas.TABLES[name]

    def _try_read(self, path: str, schema: StructType) -> DataFrame | None:
        if path in self._missing:
            return None
        try:
            df = self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                self._missing.add(path)
                return None
            raise
        return df.select(*schema.fieldNames())

    def base(self, name: str) -> DataFrame:
        """The table as delivered or last replaced, without batches appended since."""
        schema, version = self.schema(name), self._replaced().get(name)
        if version:
            return self.spark.read.schema(schema).parquet(version[0])
        if name in self.fed_tables or name in STORE_OWNED_TABLES:
            return self.spark.createDataFrame([], schema)
        df = self._try_read(f"{self.base_dir}/{name}.parquet", schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def appended(self, name: str) -> DataFrame | None:
        """All finished batches appended to ``name``, or None when there are none.

        What a stopped write left behind has no marker and is not read.
        """
        folder, schema = f"{self.write_dir}/{name}", self.schema(name)
        if folder in self._missing:
            return None
        files, markers = _file_system(self.spark, f"{folder}/batch=*/_SUCCESS")
        finished = [f.getPath().getParent().toString() for f in files.globStatus(markers) or []]
        _, included = self._replaced().get(name, (None, frozenset()))
        finished = [path for path in finished if path.rsplit("/", 1)[-1] not in included]
        if not finished:
            return None
        return self.spark.read.schema(schema).parquet(*finished).select(*schema.fieldNames())

    def _replaced(self) -> dict[str, tuple[str, frozenset[str]]]:
        """Where the latest contents of replaced tables are, and the batches they include."""
        folder = f"{self.write_dir}/{VERSIONS}"
        if folder in self._missing:
            return {}
        files, markers = _file_system(self.spark, f"{folder}/*/manifest/_SUCCESS")
        finished = sorted(f.getPath().getParent().toString() for f in files.globStatus(markers) or [])
        for path in finished:
            if path not in self._manifests:
                rows = self.spark.read.schema("table string, batches array<string>").parquet(path).collect()
                self._manifests[path] = {r["table"]: (f"{path.removesuffix('/manifest')}/{r['table']}", frozenset(r["batches"])) for r in rows}
        return {name: found for path in finished for name, found in self._manifests[path].items()}

    def replace(self, tables: dict[str, DataFrame], dropped: dict[str, DataFrame] | None = None) -> str:
        """Give whole tables new contents, all at once, and return the folder that holds them.

        Readers see the old tables until all new ones are written. What a stopped run leaves
        behind is never read, and running it again starts over. ``dropped`` rows are kept in
        the folder's ``dropped``, for review. Old contents stay where they are.
        """
        folder = f"{self.write_dir}/{VERSIONS}/{_dt.datetime.now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        manifest = []
        for name, rows in tables.items():
            files, batches = _file_system(self.spark, f"{self.write_dir}/{name}/batch=*/_SUCCESS")
            manifest.append((name, [f.getPath().getParent().getName() for f in files.globStatus(batches) or []]))
            rows.select(*self.schema(name).fieldNames()).write.parquet(f"{folder}/{name}")
        for name, rows in (dropped or {}).items():
            rows.write.parquet(f"{folder}/dropped/{name}")
        self.spark.createDataFrame(manifest, "table string, batches array<string>").coalesce(1).write.parquet(f"{folder}/manifest")
        self._missing.discard(f"{self.write_dir}/{VERSIONS}")
        return folder

    def read(self, name: str) -> DataFrame:
        """The table as it stands: base rows followed by appended batches."""
        df = self.base(name)
        extra = self.appended(name)
        df = df if extra is None else df.unionByName(extra)
        return spread(df) if self.spread_feeds and name in FEED_TABLES else df

    def append(self, name: str, rows: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Append ``rows`` as one new batch and return the batch as written.

        The returned frame reads the written files, so it no longer depends on the
        tables it was computed from and stays fixed after the append. The row
        count is observed while writing (no second pass) and kept in ``batches``.
        """
        schema = self.schema(name)
        batch_id = batch_id or new_batch_id()
        path = f"{self.write_dir}/{name}/batch={batch_id}"
        written = Observation(f"append_{name}")
        typed = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema])
        with self._described(f"append {name} batch={batch_id}"):
            typed.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self.batches.append({"table": name, "batch": batch_id, "path": path, "rows": written.get["rows"]})
        self._missing.discard(f"{self.write_dir}/{name}")
        return self.spark.read.schema(schema).parquet(path)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a staging folder and read them back, cutting lineage.

        Used where a later step must see exactly the rows an earlier step saw, even
        after executors are lost and partitions are recomputed.
        """
        path = f"{self.write_dir}/_staging/{new_batch_id()}"
        with self._described("stage intermediate rows"):
            rows.write.mode("errorifexists").parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    @contextmanager
    def staging(self) -> Iterator[None]:
        """Remove what is staged inside the block once it ends.

        For loads whose results read only appended batches. After an error the staged
        rows stay, to look into.
        """
        before = len(self._staged)
        yield
        for path in self._staged[before:]:
            files, place = _file_system(self.spark, path)
            files.delete(place, True)
        del self._staged[before:]

    @contextmanager
    def _described(self, text: str):
        """Name the Spark jobs of a write, so they are found in the event log."""
        try:
            context = self.spark.sparkContext
        except Exception:
            context = None
        if context is None:
            yield
            return
        previous = context.getLocalProperty("spark.job.description")
        context.setJobDescription(text)
        try:
            yield
        finally:
            context.setJobDescription(previous)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read the named columns of every row of a stored table.

    Selecting right after the scan lets Parquet read only those columns.
    """
    return read_table(spark, data_dir, name).select(*columns)
