"""Pipeline runs: provisioning the layers and the end-to-end medallion refresh.

``medallion_refresh`` runs Bronze loads, the Bronze audit, the Silver rebuild, the Gold
table and the sign-off. The table versions of each finished stage are recorded in the
lake's manifest under the run's load time, so rerunning the same load time after a stop
switches back to them and resumes at the first unfinished stage; stages write new table
versions, so a rerun never duplicates rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.audits import bronze_quality_report
from bazaar.plans.gold import catalog, gold_behavior, publish_gold
from bazaar.plans.reconcile import gold_signoff
from bazaar.plans.silver import load_silver, read_silver, silver_schema
from bazaar.schemas import ALL_TABLES
from bazaar.sources.bronze import default_load_ts, load_bronze, new_version, read_bronze
from bazaar.sources.raw import raw_path, raw_table
from bazaar.sources.storage import Lake, version_for


def provision_layers(spark: SparkSession, root: str | None = None, reset: bool = False) -> DataFrame:
    """Create the Bronze and Silver namespaces with their twelve empty typed tables and
    the Gold namespace with its empty behaviour table. Existing tables are kept unless ``reset`` is asked for, in which
    case an empty version becomes current (earlier versions stay on storage)."""
    lake = Lake(spark, root)
    gold = gold_behavior({s.name: spark.createDataFrame([], silver_schema(s)) for s in ALL_TABLES}).schema
    tables = [*[("bronze", s.name, s.schema) for s in ALL_TABLES], *[("silver", s.name, silver_schema(s)) for s in ALL_TABLES],
              ("gold", "behavior", gold)]
    todo = [t for t in tables if reset or not lake.exists(*t[:2])]
    rows = [(layer, name, len(schema), "kept" if (layer, name, schema) not in todo else "reset" if reset else "created")
            for layer, name, schema in tables]

    def create(item) -> tuple[str, str, str]:
        layer, name, schema = item
        version = new_version(dt.datetime.now())
        path = lake.version_path(layer, name, version)
        empty = spark.createDataFrame([], schema)
        if layer == "bronze":
            empty = empty.selectExpr("*", "CAST(NULL AS STRING) AS _reason", "CAST(NULL AS BIGINT) AS _rows",
                                     "'accepted' AS _status").limit(0)
            empty.write.mode("errorifexists").partitionBy("_status").parquet(path)
        else:
            empty.write.mode("errorifexists").parquet(path)
        return layer, name, version

    if todo:
        with ThreadPoolExecutor(max_workers=6) as pool:
            lake.commit_many(list(pool.map(create, todo)))
    return spark.createDataFrame(rows, "layer string, table_name string, columns int, status string")


def landing_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing table: whether its file schema carries every declared column with the
    declared type, and how many rows it holds."""
    frames = []
    for spec in ALL_TABLES:
        found = {f.name: f.dataType for f in spark.read.parquet(raw_path(source_dir, spec.name)).schema.fields}
        ok = all(found.get(c) == t for c, t in spec.columns)
        frames.append(raw_table(spark, source_dir, spec.name, [spec.key])
                      .agg(F.count(F.lit(1)).alias("source_rows"))
                      .select(F.lit(spec.name).alias("table_name"), "source_rows",
                              F.lit(ok).alias("source_schema_ok")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def provision_layers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provision the lake named by the session and check the landing folder against the
    declared schemas: one row per layer table with the landing table's row count."""
    provisioned = provision_layers(spark)
    return provisioned.join(landing_check(spark, source_dir), "table_name", "left")


def _stage(lake: Lake, run: str, tables: list[tuple[str, str]], work: Callable[[], object]) -> None:
    """Do ``work``, which makes new versions of ``tables`` (layer, name) current, and record
    these versions for ``run``. If the run has done it before, the versions that it made
    become current again instead, whatever other runs wrote since."""
    made = [(layer, name, lake.current_version(run, f"{layer}/{name}")) for layer, name in tables]
    if all(version for *_, version in made):
        changed = [(layer, name, version) for layer, name, version in made if lake.current_version(layer, name) != version]
        if changed:
            lake.commit_many(changed)
        return
    work()
    lake.commit_many([(run, f"{layer}/{name}", lake.current_version(layer, name)) for layer, name in tables])


def medallion_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                      load_ts: dt.datetime | None = None) -> DataFrame:
    """Raw tables to Bronze, audits, Silver, Gold and reconciliation; returns the Gold
    sign-off verdicts (check_name, expected, actual, status)."""
    lake = Lake(spark, root)
    load_ts = load_ts or default_load_ts()
    run = f"run-{version_for(load_ts)}"

    def bronze(table: str) -> DataFrame:
        return read_bronze(lake, table)

    def load() -> None:
        results = load_bronze(spark, {s.name: partial(raw_table, spark, source_dir, s.name) for s in ALL_TABLES}, lake, load_ts)
        failed = [r for r in results if r.status != "SUCCEEDED"]
        if failed:
            raise RuntimeError(f"bronze load failed for {[r.table_name for r in failed]}: {failed[0].error}")

    def audit() -> None:
        report = bronze_quality_report({s.name: bronze(s.name) for s in ALL_TABLES}, events_unique=True)
        lake.write(report.coalesce(1), "reports", "bronze_quality", new_version(load_ts))

    def build_gold() -> None:
        silver = {s.name: read_silver(lake, s.name) for s in ALL_TABLES}
        products = silver["product_info"]
        lake.write(gold_behavior(silver | {"product_info": catalog(products, products)}), "gold", "behavior", new_version(load_ts))

    def sign_off() -> None:
        report = gold_signoff(bronze("interaction_info"), bronze("purchase_info"), lake.read("gold", "behavior"))
        lake.write(report.coalesce(1), "reports", "gold_signoff", new_version(load_ts))

    _stage(lake, run, [("bronze", s.name) for s in ALL_TABLES], load)
    _stage(lake, run, [("reports", "bronze_quality")], audit)
    _stage(lake, run, [("silver", s.name) for s in ALL_TABLES], lambda: load_silver(spark, lake, load_ts))
    _stage(lake, run, [("gold", "behavior")], build_gold)
    publish_gold(lake)
    _stage(lake, run, [("reports", "gold_signoff")], sign_off)
    return lake.read("reports", "gold_signoff")


def medallion_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return medallion_refresh(spark, source_dir)

