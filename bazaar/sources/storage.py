"""Versioned Parquet tables with an atomic switch to the new version.

A Parquet overwrite deletes the old files before the new ones exist, so a failed or
interrupted load would leave an empty or half-written table. Instead every write goes to
a fresh version folder ``<root>/<layer>/<table>/v=<version>``; only after Spark's job
commit succeeds is a commit record written to the lake's manifest (``<root>/_commits``), and
readers always resolve the newest committed version. A reader therefore sees either the
previous table or the complete new one, never a mix, and a failed load keeps the
previous version current.

Each attempt writes a fresh folder named after its load time (plus a short random
suffix), so a rerun never overwrites the version readers are using; rerunning a stopped
run with the same load time writes the same rows again and switches to them, so nothing
is duplicated. Old versions are kept: every write goes to a folder that did not exist
(``errorifexists``), so nothing here deletes or replaces data. Each commit is one
small file in its own folder, so concurrent writers never share a temporary directory,
and the manifest is read once per ``Lake`` object.

The root comes from the session setting ``bazaar.lake.root`` or, when that is unset,
from a ``bazaar-lake`` folder under the cluster's ``spark.checkpoint.dir``, which is
shared storage on a cluster.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get("bazaar.lake.root", None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError("set bazaar.lake.root or spark.checkpoint.dir to a shared folder for the lake")
    return checkpoint.rstrip("/") + "/bazaar-lake"


def version_for(load_ts: dt.datetime | None) -> str:
    """A sortable version id: from the load time when given, else from the clock."""
    ts = load_ts or dt.datetime.now()
    return ts.strftime("%Y%m%dT%H%M%S%f")


class Lake:
    """The layered table store under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or lake_root(spark)).rstrip("/")
        self._snapshot: dict[tuple[str, str], str] | None = None

    def commits(self) -> DataFrame | None:
        """Every version that was ever made current, with its time; None in a new lake."""
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true").parquet(self.manifest_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return None

    def _versions(self) -> dict[tuple[str, str], str]:
        """Current version per (layer, table): the manifest is read once per ``Lake`` and
        then kept up to date with this instance's own commits."""
        if self._snapshot is None:
            commits = self.commits()
            latest = [] if commits is None else (commits.groupBy("layer", "table_name")
                                                 .agg(F.max_by("version", F.struct("committed_at", "version")).alias("version")).collect())
            self._snapshot = {(r["layer"], r["table_name"]): r["version"] for r in latest}
        return self._snapshot

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_commits"

    def version_path(self, layer: str, table: str, version: str) -> str:
        return f"{self.root}/{layer}/{table}/v={version}"

    def write(self, df: DataFrame, layer: str, table: str, version: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and make it current. Returns its folder."""
        path = self.version_path(layer, table, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(layer, table, version)
        return path

    def commit(self, layer: str, table: str, version: str) -> None:
        self.commit_many([(layer, table, version)])

    def commit_many(self, entries: list[tuple[str, str, str]]) -> None:
        """Make several versions current with one manifest append."""
        now = dt.datetime.now()
        rows = [(layer, table, version, now) for layer, table, version in entries]
        # Each commit writes its own folder, so concurrent writers never share a job's
        # temporary output directory.
        folder = f"{self.manifest_path}/commit={now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(folder)
        versions = self._versions()
        for layer, table, version in entries:
            versions[(layer, table)] = version

    def refresh(self) -> None:
        """Forget the cached manifest, to see commits made by other writers."""
        self._snapshot = None

    def current_version(self, layer: str, table: str) -> str | None:
        return self._versions().get((layer, table))

    def tables(self, layer: str) -> dict[str, str]:
        """Current version of every table of ``layer``."""
        return {table: version for (own, table), version in self._versions().items() if own == layer}

    def current_path(self, layer: str, table: str) -> str:
        version = self.current_version(layer, table)
        if version is None:
            raise FileNotFoundError(f"no committed version of {layer}.{table} under {self.root}")
        return self.version_path(layer, table, version)

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.current_path(layer, table))

    def current_rows_sql(self, layer: str, table: str, columns: Iterable[str]) -> str:
        """SQL for the rows of a table's current version at the time it runs. A view of it
        follows later loads: the version folder is looked up in the manifest by each query."""
        return (f"SELECT {', '.join(columns)} FROM parquet.`{self.root}/{layer}/{table}` WHERE v = "
                f"(SELECT max_by(version, struct(committed_at, version)) FROM parquet.`{self.manifest_path}` "
                f"WHERE layer = '{layer}' AND table_name = '{table}')")

    def exists(self, layer: str, table: str) -> bool:
        return self.current_version(layer, table) is not None


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows written so far: for each batch only its latest complete attempt, so a batch
    that was replayed after a crash counts once."""
    full = T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])
    try:
        written = spark.read.schema(full).parquet(f"{folder}/data")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    latest = written.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return written.join(latest, ["batch", "attempt"], "left_semi").select(*schema.fieldNames())


def scan_table(spark: SparkSession, layer: str, table: str, root: str | None = None) -> DataFrame:
    """The current version of a lake table, for inspection or further queries. Bronze
    tables show their accepted rows; the rejected ones are in the quarantine."""
    from bazaar.sources.bronze import read_bronze

    lake = Lake(spark, root)
    return read_bronze(lake, table) if layer == "bronze" else lake.read(layer, table)
