"""Raw-data audits: keys, padding, amounts, references, chronology, domains and ranges.

Audits only report; nothing is removed or blocked. Each takes DataFrames, so the same
check runs on a raw export before loading or on a Bronze table after it.

Scale notes:

* Reference checks stack every foreign key of a child table into (parent, id) rows,
  count them per distinct id (combined map-side, so a hot id is one row), and run
  **one** anti-join against the stacked parent keys instead of one per reference.
* Padding and width checks unpivot the audited columns and filter *before* the
  distinct, so only offending values are shuffled.
* The report fuses all checks into 38 counts and can store them as a table version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import has_leading_padding, norm_id, parse_catalog_date, reduced_form
from bazaar.schemas import ALL_TABLES, AUDITED_REFERENCES, BY_NAME, PADDING_COLUMNS, TableSpec
from bazaar.sources.bronze import new_version
from bazaar.sources.raw import RawTables
from bazaar.sources.storage import Lake

# Known device types and interaction types.
DEVICE_TYPES = ("desktop", "mobile", "tablet")
INTERACTION_TYPES = ("view", "click", "add_to_cart", "remove_from_cart", "add_to_wishlist", "remove_from_wishlist")
AGE_RANGE = (18, 100)
RATING_RANGE = (1, 5)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, source_dir)
    return {s.name: raw(s.name) for s in ALL_TABLES}


# ---------------------------------------------------------------- primary keys

def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: each key value (ignoring case) held by more than one row, and one row
    for the NULL key if any row lacks its key."""
    frames = []
    for name, df in tables.items():
        key = BY_NAME[name].key
        counts = (df.groupBy(norm_id(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
                  .filter((F.col("row_count") > 1) | F.col("key_value").isNull()))
        frames.append(counts.select(F.lit(name).alias("table_name"), "key_value", "row_count"))
    return _union(frames)


def audit_primary_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return audit_primary_keys({s.name: raw(s.name, s.key) for s in ALL_TABLES})


AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS table_name, upper({s.key}) AS key_value, count(*) AS row_count FROM {s.name} "
    f"GROUP BY 2 HAVING count(*) > 1 OR upper({s.key}) IS NULL" for s in ALL_TABLES)


# ---------------------------------------------------------------- padding

def audit_padding(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (table, column, row id, value) whose value carries leading padding."""
    frames = []
    for name, cols in PADDING_COLUMNS.items():
        if name not in tables:
            continue
        key = BY_NAME[name].key
        long = tables[name].select(norm_id(key).alias("row_id"), *cols).unpivot(
            "row_id", list(cols), "column_name", "value")
        frames.append(long.filter(has_leading_padding("value"))
                      .select(F.lit(name).alias("table_name"), "column_name", "row_id", "value"))
    return _union(frames).distinct()


def audit_padding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return audit_padding({t: raw(t, BY_NAME[t].key, *cols) for t, cols in PADDING_COLUMNS.items()})


AUDIT_PADDING_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, upper({BY_NAME[t].key}) AS row_id, {c} AS value FROM {t} "
    f"WHERE {c} LIKE ' %' AND trim({c}, ' ') <> ''" for t, cols in PADDING_COLUMNS.items() for c in cols)


# ---------------------------------------------------------------- line amounts

AMOUNTS = ("total_amount", "quantity", "unit_price")


def wrong_amounts() -> F.Column:
    """Whether a figure is missing, zero or negative, or the total isn't exactly quantity times unit price."""
    t, q, p = (F.col(c) for c in AMOUNTS)
    return t.isNull() | q.isNull() | p.isNull() | (t <= 0) | (q <= 0) | (p <= 0) | (t != q * p)


def audit_line_amounts(purchases: DataFrame) -> DataFrame:
    """Distinct (total, quantity, unit price) with wrong amounts."""
    return purchases.filter(wrong_amounts()).select(*AMOUNTS).distinct()


AUDIT_LINE_AMOUNTS_SQL = """
SELECT DISTINCT total_amount, quantity, unit_price FROM purchase_info
WHERE total_amount IS NULL OR quantity IS NULL OR unit_price IS NULL OR total_amount <= 0 OR quantity <= 0
   OR unit_price <= 0 OR total_amount <> quantity * unit_price
"""


def audit_line_amounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_line_amounts(RawTables(spark, source_dir)("purchase_info", "total_amount", "quantity", "unit_price"))


# ---------------------------------------------------------------- references

def orphan_counts(child: DataFrame, child_key: str, references: tuple[tuple[str, str], ...],
                  parents: dict[str, DataFrame], dedupe_rows: bool = False) -> DataFrame:
    """Rows of ``child`` whose reference is not NULL and matches no key of its parent.

    Returns one row per (parent_table, column_name), zero counts included. With
    ``dedupe_rows`` a row counts once however often it was delivered (rows are told
    apart by ``child_key``)."""
    refs = [F.struct(F.lit(p).alias("parent_table"), F.lit(c).alias("column_name"), norm_id(c).alias("ref"))
            for c, p in references]
    rows = child.withColumn(child_key, norm_id(child_key)).dropDuplicates([child_key]) if dedupe_rows else child
    # One row per distinct reference before the anti-join: a hot id (the product that
    # draws a tenth of all events) is summed map-side instead of skewing the join.
    per_ref = (rows.select(F.explode(F.array(*refs)).alias("_r")).select("_r.*").filter(F.col("ref").isNotNull())
               .groupBy("parent_table", "column_name", "ref").agg(F.count(F.lit(1)).alias("_n")))
    parent_keys = _union([parents[p].select(F.lit(p).alias("parent_table"), norm_id(BY_NAME[p].key).alias("ref"))
                          for p in sorted({p for _, p in references})]).distinct()
    orphans = per_ref.join(parent_keys, ["parent_table", "ref"], "left_anti")
    found = orphans.groupBy("parent_table", "column_name").agg(F.sum("_n").alias("orphan_count"))
    spine = child.sparkSession.createDataFrame([(p, c) for c, p in references],
                                               "parent_table string, column_name string")
    return (spine.join(found, ["parent_table", "column_name"], "left")
            .select("parent_table", "column_name", F.coalesce("orphan_count", F.lit(0)).cast("bigint").alias("orphan_count")))


def _orphan_job(spark: SparkSession, source_dir: str, child: str, dedupe: bool) -> DataFrame:
    raw = RawTables(spark, source_dir)
    refs = AUDITED_REFERENCES[child]
    spec = BY_NAME[child]
    parents = {p: raw(p, BY_NAME[p].key) for _, p in refs}
    return orphan_counts(raw(child, spec.key, *[c for c, _ in refs]), spec.key, refs, parents, dedupe).select(
        "parent_table", "orphan_count")


def audit_orphan_interactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _orphan_job(spark, source_dir, "interaction_info", True)


def audit_orphan_purchases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _orphan_job(spark, source_dir, "purchase_info", False)


def audit_orphan_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _orphan_job(spark, source_dir, "review_info", False)


def _orphan_sql(child: str, distinct: bool) -> str:
    spec = BY_NAME[child]
    parts = []
    for col, parent in AUDITED_REFERENCES[child]:
        counted = f"count(DISTINCT upper({spec.key}))" if distinct else "count(*)"
        parts.append(f"SELECT '{parent}' AS parent_table, (SELECT {counted} FROM {child} c WHERE c.{col} IS NOT NULL "
                     f"AND upper(c.{col}) NOT IN (SELECT upper({BY_NAME[parent].key}) FROM {parent})) AS orphan_count")
    return " UNION ALL ".join(parts)


AUDIT_ORPHAN_INTERACTIONS_SQL = _orphan_sql("interaction_info", True)
AUDIT_ORPHAN_PURCHASES_SQL = _orphan_sql("purchase_info", False)
AUDIT_ORPHAN_REVIEWS_SQL = _orphan_sql("review_info", False)


# ---------------------------------------------------------------- chronology

def audit_purchase_before_signup(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Order lines dated strictly before a matching account row's signup date."""
    accounts = users.select(norm_id("user_id").alias("user_id"), "signup_date").distinct()
    lines = purchases.select(norm_id("purchase_id").alias("purchase_id"), norm_id("user_id").alias("user_id"),
                             "order_date")
    return (lines.join(accounts, "user_id", "inner").filter(F.col("order_date") < F.col("signup_date"))
            .select("purchase_id", "order_date", "signup_date").distinct())


AUDIT_PURCHASE_BEFORE_SIGNUP_SQL = """
SELECT DISTINCT upper(p.purchase_id) AS purchase_id, p.order_date, u.signup_date
FROM purchase_info p JOIN user_info u ON upper(u.user_id) = upper(p.user_id)
WHERE p.order_date < u.signup_date
"""


def audit_purchase_before_signup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return audit_purchase_before_signup(raw("purchase_info", "purchase_id", "user_id", "order_date"),
                                        raw("user_info", "user_id", "signup_date"))


def audit_review_before_purchase(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reviews written before midnight of the reviewed line's order date."""
    lines = purchases.select(norm_id("purchase_id").alias("purchase_id"), "order_date")
    return (reviews.select(norm_id("review_id").alias("review_id"), norm_id("purchase_id").alias("purchase_id"),
                           "review_date")
            .join(lines, "purchase_id", "inner")
            .filter(F.col("review_date") < F.col("order_date").cast("timestamp_ntz"))
            .select("review_id", "review_date", "order_date").distinct())


AUDIT_REVIEW_BEFORE_PURCHASE_SQL = """
SELECT DISTINCT upper(r.review_id) AS review_id, r.review_date, p.order_date
FROM review_info r JOIN purchase_info p ON upper(p.purchase_id) = upper(r.purchase_id)
WHERE r.review_date < CAST(p.order_date AS TIMESTAMP)
"""


def audit_review_before_purchase_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return audit_review_before_purchase(raw("review_info", "review_id", "purchase_id", "review_date"),
                                        raw("purchase_info", "purchase_id", "order_date"))


# ---------------------------------------------------------------- domains and ranges

def audit_domain(df: DataFrame, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Distinct reduced forms (lower-case, trailing spaces removed) outside ``allowed``."""
    return df.filter(~reduced_form(column).isin(*allowed)).select(reduced_form(column).alias(column)).distinct()


def audit_device_domain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_domain(RawTables(spark, source_dir)("session_info", "device_type"), "device_type", DEVICE_TYPES)


def audit_interaction_domain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_domain(RawTables(spark, source_dir)("interaction_info", "interaction_type"), "interaction_type",
                        INTERACTION_TYPES)


AUDIT_DEVICE_DOMAIN_SQL = """
SELECT DISTINCT lower(rtrim(device_type, ' ')) AS device_type FROM session_info
WHERE device_type IS NOT NULL AND lower(rtrim(device_type, ' ')) NOT IN ('desktop', 'mobile', 'tablet')
"""

AUDIT_INTERACTION_DOMAIN_SQL = """
SELECT DISTINCT lower(rtrim(interaction_type, ' ')) AS interaction_type FROM interaction_info
WHERE interaction_type IS NOT NULL AND lower(rtrim(interaction_type, ' ')) NOT IN
  ('view', 'click', 'add_to_cart', 'remove_from_cart', 'add_to_wishlist', 'remove_from_wishlist')
"""


def audit_age_range(users: DataFrame, bounds: tuple[int, int] = AGE_RANGE) -> DataFrame:
    """Distinct (user id, age) outside the bounds; both bounds and NULL pass."""
    return (users.filter(~F.col("age").between(*bounds))
            .select(norm_id("user_id").alias("user_id"), "age").distinct())


def audit_age_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_age_range(RawTables(spark, source_dir)("user_info", "user_id", "age"))


AUDIT_AGE_RANGE_SQL = "SELECT DISTINCT upper(user_id) AS user_id, age FROM user_info WHERE age < 18 OR age > 100"


def audit_rating_range(reviews: DataFrame, bounds: tuple[int, int] = RATING_RANGE) -> DataFrame:
    """Reviews whose rating lies outside the bounds."""
    return reviews.filter(~F.col("rating").between(*bounds)).select(norm_id("review_id").alias("review_id"), "rating")


def audit_rating_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_rating_range(RawTables(spark, source_dir)("review_info", "review_id", "rating"))


AUDIT_RATING_RANGE_SQL = "SELECT upper(review_id) AS review_id, rating FROM review_info WHERE rating < 1 OR rating > 5"


# ---------------------------------------------------------------- checks beyond the 38-check report

def audit_unchecked_references(purchases: DataFrame, interactions: DataFrame, reviews: DataFrame,
                               sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Broken references the 38-check report does not cover: line to event, review to
    line, visit to account; plus how many event ids two or more lines share."""
    def orphans(child: DataFrame, col: str, parent: DataFrame, pkey: str, label: tuple[str, str]) -> DataFrame:
        refs = (child.filter(F.col(col).isNotNull()).groupBy(norm_id(col).alias("ref"))
                .agg(F.count(F.lit(1)).alias("_n")))
        keys = parent.select(norm_id(pkey).alias("ref")).distinct()
        return (refs.join(keys, "ref", "left_anti")
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_count"))
                .select(F.lit(label[0]).alias("table_name"), F.lit(label[1]).alias("column_name"), "orphan_count"))

    distinct_lines = purchases.select(norm_id("purchase_id").alias("purchase_id"),
                                      norm_id("interaction_id").alias("interaction_id")).distinct()
    shared = (distinct_lines.filter(F.col("interaction_id").isNotNull()).groupBy("interaction_id")
              .agg(F.count(F.lit(1)).alias("n")).agg(F.count_if(F.col("n") >= 2).alias("shared_count"))
              .select(F.lit("purchase_info").alias("table_name"), "shared_count"))
    parts = _union([
        orphans(distinct_lines, "interaction_id", interactions, "interaction_id", ("purchase_info", "interaction_id")),
        orphans(reviews.select("review_id", "purchase_id").distinct(), "purchase_id", purchases, "purchase_id",
                ("review_info", "purchase_id")),
        orphans(sessions.select("session_id", "user_id").distinct(), "user_id", users, "user_id",
                ("session_info", "user_id")),
    ])
    shared = shared.withColumn("column_name", F.lit("interaction_id"))
    return (parts.unionByName(shared, allowMissingColumns=True)
            .groupBy("table_name", "column_name")
            .agg(F.first("orphan_count", ignorenulls=True).alias("orphan_count"),
                 F.coalesce(F.first("shared_count", ignorenulls=True), F.lit(0)).cast("bigint").alias("shared_count")))


AUDIT_UNCHECKED_REFERENCES_SQL = """
WITH l AS (SELECT DISTINCT upper(purchase_id) AS pid, upper(interaction_id) AS iid FROM purchase_info),
r AS (SELECT DISTINCT review_id, upper(purchase_id) AS pid FROM review_info),
s AS (SELECT DISTINCT session_id, upper(user_id) AS uid FROM session_info)
SELECT 'purchase_info' AS table_name, 'interaction_id' AS column_name,
       (SELECT count(*) FROM l WHERE iid IS NOT NULL AND iid NOT IN (SELECT upper(interaction_id) FROM interaction_info))
         AS orphan_count,
       (SELECT count(*) FROM (SELECT iid FROM l WHERE iid IS NOT NULL GROUP BY iid HAVING count(*) >= 2)) AS shared_count
UNION ALL
SELECT 'review_info', 'purchase_id',
       (SELECT count(*) FROM r WHERE pid IS NOT NULL AND pid NOT IN (SELECT upper(purchase_id) FROM purchase_info)), 0
UNION ALL
SELECT 'session_info', 'user_id',
       (SELECT count(*) FROM s WHERE uid IS NOT NULL AND uid NOT IN (SELECT upper(user_id) FROM user_info)), 0
"""


def audit_unchecked_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return audit_unchecked_references(raw("purchase_info", "purchase_id", "interaction_id"),
                                      raw("interaction_info", "interaction_id"),
                                      raw("review_info", "review_id", "purchase_id"),
                                      raw("session_info", "session_id", "user_id"),
                                      raw("user_info", "user_id"))


def audit_unparsed_dates(products: DataFrame) -> DataFrame:
    """Catalog dates present in the export that the Silver date rule turns into NULL."""
    d = F.col("date_added")
    return (products.filter(d.isNotNull() & (F.trim(d) != "") & parse_catalog_date(d).isNull())
            .select(norm_id("product_id").alias("product_id"), "date_added").distinct())


AUDIT_UNPARSED_DATES_SQL = r"""
WITH t AS (SELECT product_id, date_added, trim(date_added, ' ') AS d FROM product_info)
SELECT DISTINCT upper(product_id) AS product_id, date_added FROM t
WHERE date_added IS NOT NULL AND d <> ''
  AND NOT coalesce(regexp_full_match(d, '\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?')
                   AND try_strptime(regexp_extract(d, '^(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') IS NOT NULL, false)
  AND NOT coalesce(regexp_full_match(d, '\d{1,2}-\d{1,2}-\d{4}') AND try_strptime(d, '%d-%m-%Y') IS NOT NULL, false)
  AND NOT coalesce(regexp_full_match(d, '\d{1,2}/\d{1,2}/\d{2}') AND try_strptime(d, '%m/%d/%y') IS NOT NULL, false)
"""


def audit_unparsed_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit_unparsed_dates(RawTables(spark, source_dir)("product_info", "product_id", "date_added"))


def audit_overlong_text(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (table, column, row id, length) of values longer than the declared width."""
    frames = []
    for name, df in tables.items():
        spec = BY_NAME[name]
        if not spec.widths:
            continue
        checks = [F.struct(F.lit(c).alias("column_name"), F.length(c).alias("value_length"),
                           F.lit(w).alias("width")) for c, w in spec.widths.items()]
        long = (df.select(norm_id(spec.key).alias("row_id"), F.explode(F.array(*checks)).alias("_c"))
                .select("row_id", "_c.*").filter(F.col("value_length") > F.col("width")))
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "row_id",
                                  F.col("value_length").cast("int").alias("value_length")))
    return _union(frames).distinct()


def audit_overlong_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return audit_overlong_text({s.name: raw(s.name, s.key, *s.widths) for s in ALL_TABLES if s.widths})


AUDIT_OVERLONG_TEXT_SQL = " UNION ".join(
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, upper({s.key}) AS row_id, length({c}) AS value_length "
    f"FROM {s.name} WHERE length({c}) > {w}" for s in ALL_TABLES for c, w in s.widths.items())


# ---------------------------------------------------------------- the whole audit

def _checklist() -> list[tuple[str, str, str, str]]:
    """(pillar, check_name, table_name, column_name) of the 38 checks, in report order."""
    rows = [("entity", "primary_key", s.name, s.key) for s in ALL_TABLES]
    rows += [("entity", "padding", t, c) for t, cols in PADDING_COLUMNS.items() for c in cols]
    rows += [("entity", "line_amount", "purchase_info", "total_amount")]
    rows += [("referential", "orphan", child, col) for child, refs in AUDITED_REFERENCES.items() for col, _ in refs]
    rows += [("chronology", "purchase_before_signup", "purchase_info", "order_date"),
             ("chronology", "review_before_purchase", "review_info", "review_date"),
             ("domain", "device_domain", "session_info", "device_type"),
             ("domain", "interaction_domain", "interaction_info", "interaction_type"),
             ("domain", "age_range", "user_info", "age"),
             ("domain", "rating_range", "review_info", "rating")]
    return rows


def _own_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of the checks that need no other table, from one scan of ``df``.

    Each row names what it violates by check, column and the values that tell violations
    apart; equal ones are counted together before the shuffle."""
    key = norm_id(spec.key)
    checks = [("primary_key", spec.key, F.lit(True), key)]
    checks += [("padding", c, has_leading_padding(c), F.to_json(F.struct(key, F.col(c)))) for c in PADDING_COLUMNS.get(spec.name, ())]
    checks += {
        "purchase_info": [("line_amount", "total_amount", wrong_amounts(), F.to_json(F.struct(*AMOUNTS)))],
        "session_info": [("device_domain", "device_type", ~reduced_form("device_type").isin(*DEVICE_TYPES), reduced_form("device_type"))],
        "interaction_info": [("interaction_domain", "interaction_type", ~reduced_form("interaction_type").isin(*INTERACTION_TYPES),
                              reduced_form("interaction_type"))],
        "user_info": [("age_range", "age", ~F.col("age").between(*AGE_RANGE), F.to_json(F.struct(key, F.col("age"))))],
        "review_info": [("rating_range", "rating", ~F.col("rating").between(*RATING_RANGE), F.lit(""))],
    }.get(spec.name, [])
    found = F.array_compact(F.array(*[F.when(wrong, F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                                                             value.alias("value"))) for check, column, wrong, value in checks]))
    values = df.select(F.inline(found)).groupBy("check_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    violations = (F.when(F.col("check_name") == "primary_key", ((F.col("rows") > 1) | F.col("value").isNull()).cast("long"))
                  .when(F.col("check_name") == "rating_range", F.col("rows")).otherwise(1))
    return (values.groupBy("check_name", "column_name").agg(F.sum(violations).alias("violations"))
            .withColumn("table_name", F.lit(spec.name)))


def bronze_quality_report(tables: dict[str, DataFrame], events_unique: bool = False) -> DataFrame:
    """One violation count per check (38 rows) under four pillars. ``events_unique`` says that
    no event comes twice, as in a Bronze table, so that events aren't moved to compare them."""
    spark = tables["user_info"].sparkSession

    def counted(df: DataFrame, check: str, table: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations")

    found = [_own_violations(tables[spec.name], spec) for spec in ALL_TABLES]
    found += [
        counted(audit_purchase_before_signup(tables["purchase_info"], tables["user_info"]), "purchase_before_signup",
                "purchase_info", "order_date"),
        counted(audit_review_before_purchase(tables["review_info"], tables["purchase_info"]), "review_before_purchase",
                "review_info", "review_date"),
    ]
    for child, refs in AUDITED_REFERENCES.items():
        parents = {p: tables[p] for _, p in refs}
        o = orphan_counts(tables[child], BY_NAME[child].key, refs, parents, child == "interaction_info" and not events_unique)
        found.append(o.select(F.lit(child).alias("table_name"), "column_name", F.col("orphan_count").alias("violations"),
                              F.lit("orphan").alias("check_name")))
    counts = _union([f.select("check_name", "table_name", "column_name", "violations") for f in found])
    checklist = spark.createDataFrame(_checklist(), "pillar string, check_name string, table_name string, "
                                                    "column_name string")
    return (checklist.join(counts, ["check_name", "table_name", "column_name"], "left")
            .select("pillar", "check_name", "table_name", "column_name",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def bronze_quality_report_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole audit over the raw tables of ``source_dir`` and store the report."""
    lake = Lake(spark, root)
    report = bronze_quality_report(_raw_tables(spark, source_dir))
    lake.write(report.coalesce(1), "reports", "bronze_quality", new_version(dt.datetime.now()))
    return lake.read("reports", "bronze_quality")
