"""Bronze loads: raw exports to typed, keyed tables plus a quarantine.

For one table the load

1. upper-cases the key and the GUID reference columns and attaches a reject reason to
   every row that breaks the declared schema (key or reference not a GUID, a required
   value missing, text longer than its declared width, a rating outside 0-255);
2. finds the keys that several rows have, brings their rows together, collapses exact
   repeats there and rejects every row of a key that still has two or more different rows.
   Rows whose key no other row has stay where they were read, in the order of the export;
3. applies the load defaults to accepted rows (a missing rating average becomes 0.0, a
   missing timestamp becomes the run's ``load_ts``);
4. writes accepted and rejected rows in **one** pass into a new table version
   partitioned by ``_status``; the Bronze table and the quarantine are the two
   partitions, and the version becomes current only after the write commits.

Rows whose key is missing or malformed are rejected anyway. They are spread by their
content instead of their key, so a flood of NULL keys cannot pile into a single task.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import is_guid
from bazaar.schemas import ALL_TABLES, BY_NAME, TableSpec
from bazaar.sources.csv import ingest_csv
from bazaar.sources.raw import raw_table
from bazaar.sources.storage import Lake, read_batches, version_for

ACCEPTED = "accepted"
REJECTED = "rejected"
CONFLICT_REASON = "conflicting rows for key"
# With more repeated keys than this, a load brings all rows together instead of sending these
# keys (8 bytes each) to every task.
MOST_REPEATED_KEYS = 5_000_000
# Versions with this prefix are folders that a stream keeps adding batches to.
STREAMED = "stream-"
# Layer under which the manifest records the version that a stream adds to.
STREAM_BASE = "stream_base"


class LoadRejected(RuntimeError):
    """A load found more rejects than it allows; the previous table stays current."""


def default_load_ts() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def new_version(load_ts: dt.datetime) -> str:
    """A fresh folder per attempt, ordered by load time."""
    return f"{version_for(load_ts)}-{uuid.uuid4().hex[:8]}"


def reject_reason(spec: TableSpec, columns: list[str] | None = None) -> F.Column:
    """All schema violations of a row joined by '; ', or NULL for a valid row. Rows
    read from CSV also carry their conversion failures and malformed lines."""
    columns = columns or []
    checks = []
    if "_malformed" in columns:
        checks.append(F.when(F.col("_malformed").isNotNull(), F.lit("malformed record")))
    if "_conversion_errors" in columns:
        checks.append(F.when(F.col("_conversion_errors").isNotNull(),
                             F.concat(F.lit("not convertible: "), F.col("_conversion_errors"))))
    checks += [F.when(F.col(spec.key).isNull() | ~is_guid(spec.key), F.lit(f"{spec.key} is not a GUID"))]
    checks += [F.when(F.col(c).isNotNull() & ~is_guid(c), F.lit(f"{c} is not a GUID")) for c in spec.id_columns]
    checks += [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in spec.required]
    checks += [F.when(F.length(c) > w, F.lit(f"{c} exceeds {w} characters")) for c, w in spec.widths.items()]
    if "rating" in spec.column_names:
        checks.append(F.when(~F.col("rating").between(0, 255), F.lit("rating outside 0-255")))
    return F.nullif(F.concat_ws("; ", *checks), F.lit(""))


def normalized(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared columns with ids upper-cased, plus ``_reason``."""
    cols = [(F.upper(F.col(c)) if c in spec.all_ids else F.col(c)).cast(t).alias(c) for c, t in spec.columns]
    return raw.select(*cols, reject_reason(spec, raw.columns).alias("_reason"))


def load_time_literal(load_ts: dt.datetime) -> F.Column:
    """``load_ts`` as a ``timestamp_ntz`` literal, built from text so that neither the
    Python process's nor the session's time zone can shift the wall time."""
    return F.lit(load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _with_defaults(df: DataFrame, spec: TableSpec, load_ts: dt.datetime) -> DataFrame:
    accepted = F.col("_status") == ACCEPTED
    for c in spec.load_time_defaults:
        df = df.withColumn(c, F.when(accepted, F.coalesce(F.col(c), load_time_literal(load_ts)))
                           .otherwise(F.col(c)))
    for c in spec.rating_default:
        df = df.withColumn(c, F.when(accepted, F.coalesce(F.col(c), F.lit(0).cast("decimal(2,1)")))
                           .otherwise(F.col(c)))
    return df


def _rows_by_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows with ``_rows``, their number of copies, all rows of a key in one task. Rows
    move once: the partitioning by key also serves to collapse copies and to compare the
    rows of a key. Copies take no memory there, however many a key has."""
    valid_key = F.coalesce(is_guid(spec.key), F.lit(False))
    spread = F.when(valid_key, F.lit(0).cast("long")).otherwise(F.xxhash64(*spec.column_names))
    return (rows.withColumn("_spread", spread).repartition(spec.key, "_spread")
            .groupBy(*spec.column_names, "_reason", "_spread").agg(F.count(F.lit(1)).alias("_rows")))


def _key_hash(key: str) -> F.Column:
    """A hash of a well-formed key, 0 for any other."""
    return F.when(is_guid(key), F.xxhash64(F.upper(key))).otherwise(F.lit(0).cast("long")).alias("_key_hash")


def repeated_keys(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Hashes of the keys that more than one row has, and of all malformed keys. Only hashes
    are moved to find them."""
    return (raw.select(_key_hash(spec.key)).groupBy("_key_hash").agg(F.count(F.lit(1)).alias("_rows"))
            .filter("_rows > 1 OR _key_hash = 0").select("_key_hash"))


def _consistent_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The row of every well-formed key whose rows are all alike. The key column is the grouping
    key itself (not the struct's copy), so the output keeps the hash partitioning by key,
    and the optimizer knows that the key is unique and drops left joins nobody reads."""
    others = [c for c in [*spec.column_names, "_reason"] if c != spec.key]
    per_key = (rows.filter(is_guid(spec.key)).repartition(spec.key).distinct().groupBy(spec.key)
               .agg(F.count(F.lit(1)).alias("_versions"), F.first(F.struct(*others)).alias("_row")))
    return per_key.filter("_versions = 1").select(spec.key, "_row.*").select(*spec.column_names, "_reason")


def _parted(raw: DataFrame, spec: TableSpec, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key isn't among ``repeated``, and the others."""
    hashed = raw.withColumn("_key_hash", _key_hash(spec.key))
    alone, others = (hashed.join(F.broadcast(repeated), "_key_hash", how).drop("_key_hash") for how in ("left_anti", "left_semi"))
    return alone, others


def stage_bronze(raw: DataFrame, spec: TableSpec, load_ts: dt.datetime, repeated: DataFrame | None = None) -> DataFrame:
    """Every distinct input row with ``_status`` (accepted or rejected), ``_reason`` and
    ``_rows`` (input rows it stands for, repeats included). With the ``repeated_keys`` of
    ``raw``, only their rows are compared; they must be few enough to broadcast."""
    cols = spec.column_names
    alone = None
    if repeated is not None:
        alone, raw = _parted(raw, spec, repeated)
    rows = _rows_by_key(normalized(raw, spec), spec)
    versions = F.count(F.lit(1)).over(Window.partitionBy(spec.key, "_spread"))
    reason = F.coalesce("_reason", F.when(versions > 1, F.lit(CONFLICT_REASON)))
    rows = rows.select(*cols, reason.alias("_reason"), "_rows")
    if alone is not None:
        rows = normalized(alone, spec).withColumn("_rows", F.lit(1).cast("long")).unionByName(rows)
    staged = (rows.withColumn("_status", F.when(F.col("_reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))))
    return _with_defaults(staged, spec, load_ts)


def bronze_accepted(raw: DataFrame, spec: TableSpec, load_ts: dt.datetime | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """The rows a load would accept, without writing anything. With the ``repeated_keys`` of
    ``raw``, only their rows are moved; they must be few enough to broadcast."""
    alone, others = (None, raw) if repeated is None else _parted(raw, spec, repeated)
    rows = _consistent_rows(normalized(others, spec), spec)
    if alone is not None:
        rows = normalized(alone, spec).unionByName(rows)
    rows = rows.filter("_reason IS NULL")
    return _with_defaults(rows.withColumn("_status", F.lit(ACCEPTED)), spec, load_ts or default_load_ts()).select(*spec.column_names)


def accepted_events(spark: SparkSession, source_dir: str, load_ts: dt.datetime | None = None) -> DataFrame:
    """The events a load would accept from a landing folder. Their repeated keys are counted first."""
    raw, spec = raw_table(spark, source_dir, "interaction_info"), BY_NAME["interaction_info"]
    repeated = repeated_keys(raw, spec)
    return bronze_accepted(raw, spec, load_ts, repeated if repeated.count() <= MOST_REPEATED_KEYS else None)


@dataclass
class LoadResult:
    table_name: str
    status: str
    rows_read: int
    rows_loaded: int
    rows_rejected: int
    seconds: float
    error: str | None = None


def stored_schema(spec: TableSpec) -> T.StructType:
    """What a stored Bronze version holds; an empty one has no file to tell it."""
    return T.StructType([*spec.schema.fields, T.StructField("_reason", T.StringType()), T.StructField("_rows", T.LongType()),
                         T.StructField("_status", T.StringType())])


def write_bronze_version(raw: DataFrame, spec: TableSpec, lake: Lake, load_ts: dt.datetime,
                         max_rejects: int | None = None) -> tuple[LoadResult, str]:
    """Stage and write one table as a new, not yet current, version; the counts are
    read back from the written files (one narrow column and the partition folder)."""
    started = time.monotonic()
    version = new_version(load_ts)
    path = lake.version_path("bronze", spec.name, version)
    repeated = repeated_keys(raw, spec).persist()
    try:
        few = repeated.count() <= MOST_REPEATED_KEYS
        (stage_bronze(raw, spec, load_ts, repeated if few else None)
         .write.mode("errorifexists").partitionBy("_status").parquet(path))
    finally:
        repeated.unpersist()
    counts = {r["_status"]: (r["n"], r["rows"]) for r in
              lake.spark.read.schema(stored_schema(spec)).parquet(path).groupBy("_status")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("_rows").alias("rows")).collect()}
    loaded = counts.get(ACCEPTED, (0, 0))[0]
    rejected = counts.get(REJECTED, (0, 0))[0]
    read = sum(v[1] for v in counts.values())
    if max_rejects is not None and rejected > max_rejects:
        raise LoadRejected(f"{spec.name}: {rejected} rejected rows exceed the limit of {max_rejects}")
    result = LoadResult(spec.name, "SUCCEEDED", int(read), int(loaded), int(rejected), time.monotonic() - started)
    return result, version


def load_bronze_table(raw: DataFrame, spec: TableSpec, lake: Lake, load_ts: dt.datetime,
                      max_rejects: int | None = None) -> LoadResult:
    """Load one table; the new version becomes current only if the load succeeds."""
    result, version = write_bronze_version(raw, spec, lake, load_ts, max_rejects)
    lake.commit("bronze", spec.name, version)
    return result


def _streamed_rows(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Rows that a stream delivered so far, with the status and defaults of a batch load. A key
    may turn out to be conflicting after its first row was written; repeats aren't counted."""
    row = T.StructType([*spec.schema.fields, T.StructField("_reason", T.StringType()),
                        T.StructField("_loaded_at", T.TimestampNTZType()), T.StructField("batch", T.LongType())])
    conflict = T.StructType([T.StructField(spec.key, T.StringType()), T.StructField("batch", T.LongType())])
    conflicts = read_batches(spark, f"{folder}/conflicts", conflict).select(spec.key).distinct().withColumn("_conflict", F.lit(True))
    reason = F.coalesce("_reason", F.when(F.col("_conflict"), F.lit(CONFLICT_REASON)))
    value = {c: F.coalesce(F.col(c), F.when(reason.isNull(), F.col("_loaded_at"))).alias(c) for c in spec.load_time_defaults}
    defaulted = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.load_time_defaults], F.lit(False))
    return (read_batches(spark, f"{folder}/rows", row).join(conflicts, spec.key, "left")
            .select(defaulted.alias("_defaulted"), *[value.get(c, F.col(c)) for c in spec.column_names], reason.alias("_reason"), F.lit(1).cast("long").alias("_rows"),
                    F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("_status")))


def _appended(base: DataFrame, streamed: DataFrame, spec: TableSpec) -> DataFrame:
    """``base`` with the rows that a stream added. A row that both hold counts once; a key
    whose rows differ is rejected in both. A default time counts as equal to any."""
    same = reduce(lambda a, b: a & b, [F.col(f"_b.{c}").eqNullSafe(F.col(f"_s.{c}")) for c in spec.column_names if c not in spec.load_time_defaults])
    for c in spec.load_time_defaults:
        same &= F.col(f"_b.{c}").eqNullSafe(F.col(f"_s.{c}")) | F.col("_s._defaulted")
    row = lambda df, name: df.select(spec.key, F.struct("*").alias(name))
    met = (row(streamed, "_s").join(row(base, "_b"), spec.key).groupBy(spec.key).agg(F.min(same).alias("_same")))
    reason = F.coalesce("_reason", F.when(~F.col("_same"), F.lit(CONFLICT_REASON)))
    both = (base.join(met, spec.key, "left")
            .unionByName(streamed.drop("_defaulted").join(met, spec.key, "left").filter("_same IS NULL OR NOT _same")))
    return both.withColumn("_reason", reason).withColumn("_status", F.when(F.col("_reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))).drop("_same")


def _current_rows(lake: Lake, spec: TableSpec) -> DataFrame:
    """Accepted and rejected rows of the newest committed load, and of the stream that has
    added to it since."""
    version = lake.current_version("bronze", spec.name)
    stored = lambda v: lake.spark.read.schema(stored_schema(spec)).parquet(lake.version_path("bronze", spec.name, v))
    if version is None or not version.startswith(STREAMED):
        return lake.spark.read.schema(stored_schema(spec)).parquet(lake.current_path("bronze", spec.name))
    streamed = _streamed_rows(lake.spark, lake.current_path("bronze", spec.name), spec)
    base = lake.current_version(STREAM_BASE, spec.name)
    return _appended(stored(base), streamed, spec) if base else streamed.drop("_defaulted")


def read_bronze(lake: Lake, table: str) -> DataFrame:
    """The current Bronze table (accepted rows of the newest committed load)."""
    spec = BY_NAME[table]
    return _current_rows(lake, spec).filter(F.col("_status") == ACCEPTED).select(*spec.column_names)


def read_quarantine(lake: Lake, table: str) -> DataFrame:
    """Rejected rows of the newest committed load, with their reason and row count."""
    spec = BY_NAME[table]
    return (_current_rows(lake, spec).filter(F.col("_status") == REJECTED)
            .select(*spec.column_names, F.col("_reason").alias("reject_reason"), F.col("_rows").alias("rows")))


# ---------------------------------------------------------------- equivalent SQL for tests

_GUID_SQL = "[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"


def accepted_rows_sql(spec: TableSpec, load_ts: str | None = None) -> str:
    """DuckDB SQL for the rows a Bronze load accepts from the raw view ``spec.name``;
    ``load_ts`` is a timestamp literal for the load-time defaults."""
    cols = [f"upper({c}) AS {c}" if c in spec.all_ids else c for c in spec.column_names]
    valid = [f"{spec.key} IS NOT NULL AND regexp_full_match({spec.key}, '{_GUID_SQL}')"]
    valid += [f"({c} IS NULL OR regexp_full_match({c}, '{_GUID_SQL}'))" for c in spec.id_columns]
    valid += [f"{c} IS NOT NULL" for c in spec.required]
    valid += [f"coalesce(length({c}) <= {w}, true)" for c, w in spec.widths.items()]
    if "rating" in spec.column_names:
        valid.append("rating BETWEEN 0 AND 255")
    out = []
    for c in spec.column_names:
        if c in spec.load_time_defaults:
            out.append(f"coalesce({c}, TIMESTAMP '{load_ts}') AS {c}")
        elif c in spec.rating_default:
            out.append(f"coalesce({c}, 0.0) AS {c}")
        else:
            out.append(c)
    return f"""
WITH d AS (SELECT DISTINCT {', '.join(cols)}, ({' AND '.join(valid)}) AS _valid FROM {spec.name}),
k AS (SELECT {spec.key} FROM d GROUP BY {spec.key} HAVING count(*) = 1)
SELECT {', '.join(out)} FROM d JOIN k USING ({spec.key}) WHERE _valid
"""


LOAD_BRONZE_USERS_SQL = accepted_rows_sql(BY_NAME["user_info"])
LOAD_BRONZE_PRODUCTS_SQL = accepted_rows_sql(BY_NAME["product_info"])
LOAD_BRONZE_PURCHASES_SQL = accepted_rows_sql(BY_NAME["purchase_info"])


# ---------------------------------------------------------------- jobs over a landing folder

REPORT_COLUMNS = "table_name string, status string, rows_read bigint, rows_loaded bigint, rows_rejected bigint, " \
                 "seconds double, error string"


def store_load_report(lake: Lake, results: list[LoadResult], load_ts: dt.datetime, report: str = "bronze_load") -> DataFrame:
    """Store one row per loaded table as the current ``report`` and return it."""
    rows = lake.spark.createDataFrame([tuple(r.__dict__.values()) for r in results], REPORT_COLUMNS)
    lake.write(rows.coalesce(1), "reports", report, new_version(load_ts))
    return lake.read("reports", report)


def _load_one(spark: SparkSession, source_dir: str, table: str, root: str | None,
              load_ts: dt.datetime | None) -> DataFrame:
    """Load one table; its counts become the report ``bronze_load_<table>``."""
    lake = Lake(spark, root)
    load_ts = load_ts or default_load_ts()
    result = load_bronze_table(raw_table(spark, source_dir, table), BY_NAME[table], lake, load_ts)
    store_load_report(lake, [result], load_ts, f"bronze_load_{table}")
    return read_bronze(lake, table)


def load_bronze_users_job(spark: SparkSession, source_dir: str, root: str | None = None,
                          load_ts: dt.datetime | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "user_info", root, load_ts)


def load_bronze_products_job(spark: SparkSession, source_dir: str, root: str | None = None,
                             load_ts: dt.datetime | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "product_info", root, load_ts)


def load_bronze_sessions_job(spark: SparkSession, source_dir: str, root: str | None = None,
                             load_ts: dt.datetime | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "session_info", root, load_ts)


def load_bronze_interactions_job(spark: SparkSession, source_dir: str, root: str | None = None,
                                 load_ts: dt.datetime | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "interaction_info", root, load_ts)


def load_bronze_purchases_job(spark: SparkSession, source_dir: str, root: str | None = None,
                              load_ts: dt.datetime | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "purchase_info", root, load_ts)


def load_bronze_reviews_job(spark: SparkSession, source_dir: str, root: str | None = None,
                            load_ts: dt.datetime | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "review_info", root, load_ts)


def load_bronze(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], lake: Lake, load_ts: dt.datetime,
                max_rejects: int | None = None, parallel: int = 6) -> list[LoadResult]:
    """Load every table in ``tables``, which opens them by name, as concurrent Spark jobs. A
    failure, a table that can't be opened too, is recorded and
    the others still load; the tables that succeeded become current together in one
    manifest commit, and a failed table keeps its previous version."""

    def one(spec: TableSpec) -> tuple[LoadResult, str | None]:
        started = time.monotonic()
        try:
            return write_bronze_version(tables[spec.name](), spec, lake, load_ts, max_rejects)
        except Exception as exc:
            return LoadResult(spec.name, "FAILED", 0, 0, 0, time.monotonic() - started, str(exc)[:1000]), None

    specs = [s for s in ALL_TABLES if s.name in tables]
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(specs)))) as pool:
        outcomes = list(pool.map(one, specs))
    done = [("bronze", r.table_name, v) for r, v in outcomes if v is not None]
    if done:
        lake.commit_many(done)
    return [r for r, _ in outcomes]


def load_bronze_all_job(spark: SparkSession, source_dir: str, root: str | None = None,
                        load_ts: dt.datetime | None = None, max_rejects: int | None = None) -> DataFrame:
    """Load the six raw tables of ``source_dir`` and store and return the load report."""
    lake = Lake(spark, root)
    load_ts = load_ts or default_load_ts()
    tables = {s.name: partial(raw_table, spark, source_dir, s.name) for s in ALL_TABLES}
    return store_load_report(lake, load_bronze(spark, tables, lake, load_ts, max_rejects), load_ts).drop("error")


def load_bronze_csv(spark: SparkSession, folder: str, root: str | None = None, load_ts: dt.datetime | None = None,
                    max_rejects: int | None = None) -> DataFrame:
    """Load a folder of CSV exports (``users.csv``, ``products.csv``, ``sessions.csv``,
    ``interactions.csv``, ``purchases.csv``, ``reviews.csv``; each a file or a folder of
    part files) into Bronze; store and return the load report with the file names and errors.
    A file that is missing or unreadable fails alone and keeps its old table."""
    lake = Lake(spark, root)
    load_ts = load_ts or default_load_ts()
    tables = {s.name: partial(ingest_csv, spark, f"{folder.rstrip('/')}/{s.csv_file}", s) for s in ALL_TABLES}
    report = store_load_report(lake, load_bronze(spark, tables, lake, load_ts, max_rejects), load_ts)
    files = F.create_map(*[F.lit(x) for s in ALL_TABLES for x in (s.name, s.csv_file)])
    return report.withColumn("file_name", files[F.col("table_name")])
