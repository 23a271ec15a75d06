"""CSV ingestion in the two dialects the shop's exports use.

* **plain**: comma-split with a header line and no quote handling (accounts, visits,
  clickstream, order lines); a double quote stays a literal character. These files are
  split across tasks like any CSV.
* **quoted**: RFC 4180 quoting with doubled quotes as the escape and fields that may
  span lines (catalog and reviews, which carry free text). ``multiLine`` files are read
  one file per task, which is why only the free-text exports use this dialect.

Fields bind by position to the declared columns and are read as text, then converted to
the declared types with ``try_cast``. A value that does not convert becomes NULL and is
named in ``_conversion_errors``; a line with the wrong number of fields is named in
``_malformed``. The Bronze load turns both into reject reasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.schemas import TableSpec

CORRUPT = "_malformed"


def _text_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in spec.column_names]
                        + [T.StructField(CORRUPT, T.StringType())])


def read_csv_text(spark: SparkSession, path: str, spec: TableSpec, quoted: bool | None = None) -> DataFrame:
    """Every field as text, plus the raw line of malformed records."""
    quoted = spec.quoted if quoted is None else quoted
    reader = (spark.read.schema(_text_schema(spec)).option("header", True).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT).option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"').option("multiLine", True)
    else:
        reader = reader.option("quote", "")
    return reader.csv(path)


def typed(text: DataFrame, spec: TableSpec) -> DataFrame:
    """Declared types via ``try_cast`` with the names of the failed conversions. Empty text
    is NULL."""
    text = text.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in spec.column_names})
    failures = [F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(), F.lit(c))
                for c, t in spec.columns if not isinstance(t, T.StringType)]
    errors = F.nullif(F.concat_ws(",", *failures), F.lit("")) if failures else F.lit(None).cast("string")
    return text.select(*[F.col(c).try_cast(t).alias(c) if not isinstance(t, T.StringType) else F.col(c)
                         for c, t in spec.columns],
                       errors.alias("_conversion_errors"), F.col(CORRUPT))


def ingest_csv(spark: SparkSession, path: str, spec: TableSpec, quoted: bool | None = None) -> DataFrame:
    """A CSV export as a typed DataFrame ready for the Bronze load."""
    return typed(read_csv_text(spark, path, spec, quoted), spec)


def ingest_csv_plain(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return ingest_csv(spark, path, spec, quoted=False)


def ingest_csv_quoted(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return ingest_csv(spark, path, spec, quoted=True)


def write_csv(df: DataFrame, path: str, quoted: bool) -> None:
    """Write an export in one of the two dialects (header line, one folder of parts) to a
    new folder; an existing folder is never replaced."""
    writer = (df.write.mode("errorifexists").option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").option("dateFormat", "yyyy-MM-dd"))
    if quoted:
        writer = writer.option("quote", '"').option("escape", '"').option("quoteAll", False)
    else:
        writer = writer.option("quote", "").option("escapeQuotes", False)
    writer.csv(path)
