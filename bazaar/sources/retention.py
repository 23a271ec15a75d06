"""Which stored versions of the Bronze tables can be removed.

Every load writes a new version and keeps the old ones. Storage rules need to know which of
them nobody reads any more. Nothing here removes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.sources.bronze import ACCEPTED, STREAM_BASE, STREAMED
from bazaar.sources.storage import Lake

COLUMNS = "table_name string, load_ts timestamp_ntz, rows bigint, location string"


def superseded_table_versions(lake: Lake, resumable_days: int = 7) -> DataFrame:
    """Versions of Bronze tables that a newer load has replaced: ``table_name``, ``load_ts``
    of the load that wrote it, accepted ``rows`` and ``location``.

    Left out are current versions, versions that a current one is built on, folders that a
    stream adds to, and versions recorded by a pipeline run of the last ``resumable_days``
    days, which return when that run resumes. A load that failed made no version current,
    so it supersedes nothing and isn't listed."""
    commits = lake.commits()
    if commits is None:
        return lake.spark.createDataFrame([], COLUMNS)
    recent = F.col("committed_at") >= F.localtimestamp() - F.make_dt_interval(F.lit(resumable_days))
    recorded = (commits.filter(F.col("layer").startswith("run-") & F.col("table_name").startswith("bronze/") & recent)
                .select(F.substring_index("table_name", "/", -1).alias("table_name"), "version"))
    based_on = commits.filter(F.col("layer") == STREAM_BASE).select("table_name", "version")
    current = lake.spark.createDataFrame(list(lake.tables("bronze").items()), "table_name string, version string")
    old = (commits.filter("layer = 'bronze'").select("table_name", "version").distinct()
           .filter(~F.col("version").startswith(STREAMED))
           .join(current.unionByName(recorded).unionByName(based_on), ["table_name", "version"], "left_anti"))
    paths = [lake.version_path("bronze", r["table_name"], r["version"]) for r in old.collect()]
    if not paths:
        return lake.spark.createDataFrame([], COLUMNS)
    file = F.col("_metadata.file_path")
    counts = (lake.spark.read.schema("_rows bigint").option("recursiveFileLookup", "true").parquet(*paths)
              .filter(file.contains(f"/_status={ACCEPTED}/"))
              .groupBy(F.regexp_extract(file, "/bronze/([^/]+)/v=", 1).alias("table_name"), F.regexp_extract(file, "/v=([^/]+)/", 1).alias("version"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return old.join(counts, ["table_name", "version"], "left").select(
        "table_name", F.to_timestamp_ntz(F.substring("version", 1, 21), F.lit("yyyyMMdd'T'HHmmssSSSSSS")).alias("load_ts"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.concat(F.lit(f"{lake.root}/bronze/"), "table_name", F.lit("/v="), "version").alias("location"))
