"""Declared shape of the six shop tables.

Each :class:`TableSpec` names a table's columns and Spark types, its primary key, the
GUID reference columns, the widths of bounded text columns, the columns that must not be
NULL and the defaults applied on load. The Bronze loader, the audits and the Silver jobs
all read these specs, so a rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    id_columns: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    load_time_defaults: tuple[str, ...] = ()
    quoted: bool = False
    csv_file: str = ""
    rating_default: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def all_ids(self) -> tuple[str, ...]:
        return (self.key, *self.id_columns)


MONEY = T.DecimalType(10, 2)

USERS = TableSpec(
    name="user_info",
    columns=(
        ("user_id", T.StringType()),
        ("age", T.IntegerType()),
        ("gender", T.StringType()),
        ("country", T.StringType()),
        ("city", T.StringType()),
        ("signup_date", T.DateType()),
        ("income_level", T.StringType()),
        ("preferred_category", T.StringType()),
        ("loyalty_tier", T.StringType()),
    ),
    key="user_id",
    # Declared widths in characters of the bounded text columns.
    widths={"gender": 20, "country": 150, "city": 100, "income_level": 12,
            "preferred_category": 50, "loyalty_tier": 15},
    csv_file="users.csv",
)

PRODUCTS = TableSpec(
    name="product_info",
    columns=(
        ("product_id", T.StringType()),
        ("product_name", T.StringType()),
        ("product_description", T.StringType()),
        ("category", T.StringType()),
        ("sub_category", T.StringType()),
        ("brand", T.StringType()),
        ("price", MONEY),
        ("rating_avg", T.DecimalType(2, 1)),
        ("review_count", T.IntegerType()),
        ("stock_quantity", T.IntegerType()),
        ("date_added", T.StringType()),
    ),
    key="product_id",
    widths={"product_name": 150, "category": 100, "sub_category": 100, "brand": 100,
            "date_added": 20},
    required=("price",),
    rating_default=("rating_avg",),
    quoted=True,
    csv_file="products.csv",
)

SESSIONS = TableSpec(
    name="session_info",
    columns=(
        ("session_id", T.StringType()),
        ("user_id", T.StringType()),
        ("start_time", T.TimestampNTZType()),
        ("device_type", T.StringType()),
        ("referrer_source", T.StringType()),
        ("is_converted", T.StringType()),
    ),
    key="session_id",
    id_columns=("user_id",),
    widths={"device_type": 50, "referrer_source": 50, "is_converted": 10},
    required=("is_converted",),
    load_time_defaults=("start_time",),
    csv_file="sessions.csv",
)

INTERACTIONS = TableSpec(
    name="interaction_info",
    columns=(
        ("interaction_id", T.StringType()),
        ("user_id", T.StringType()),
        ("product_id", T.StringType()),
        ("session_id", T.StringType()),
        ("interaction_type", T.StringType()),
        ("timestamp", T.TimestampNTZType()),
        ("dwell_time_ms", T.IntegerType()),
    ),
    key="interaction_id",
    id_columns=("user_id", "product_id", "session_id"),
    widths={"interaction_type": 50},
    required=("dwell_time_ms",),
    load_time_defaults=("timestamp",),
    csv_file="interactions.csv",
)

PURCHASES = TableSpec(
    name="purchase_info",
    columns=(
        ("purchase_id", T.StringType()),
        ("order_id", T.StringType()),
        ("user_id", T.StringType()),
        ("product_id", T.StringType()),
        ("session_id", T.StringType()),
        ("interaction_id", T.StringType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("total_amount", MONEY),
        ("order_date", T.DateType()),
    ),
    key="purchase_id",
    id_columns=("order_id", "user_id", "product_id", "session_id", "interaction_id"),
    required=("unit_price", "total_amount"),
    csv_file="purchases.csv",
)

REVIEWS = TableSpec(
    name="review_info",
    columns=(
        ("review_id", T.StringType()),
        ("user_id", T.StringType()),
        ("product_id", T.StringType()),
        ("purchase_id", T.StringType()),
        ("rating", T.ShortType()),
        ("title", T.StringType()),
        ("review_text", T.StringType()),
        ("review_date", T.TimestampNTZType()),
    ),
    key="review_id",
    id_columns=("user_id", "product_id", "purchase_id"),
    widths={"title": 150},
    required=("rating",),
    load_time_defaults=("review_date",),
    quoted=True,
    csv_file="reviews.csv",
)

# Load order of the Bronze run.
ALL_TABLES: tuple[TableSpec, ...] = (USERS, PRODUCTS, SESSIONS, INTERACTIONS, PURCHASES, REVIEWS)
BY_NAME: dict[str, TableSpec] = {s.name: s for s in ALL_TABLES}

# Columns the padding audit inspects, per table, in the order the audit reports them.
PADDING_COLUMNS: dict[str, tuple[str, ...]] = {
    "interaction_info": ("interaction_type",),
    "product_info": ("product_name", "product_description", "category", "sub_category", "brand"),
    "review_info": ("title", "review_text"),
    "session_info": ("device_type", "referrer_source", "is_converted"),
    "user_info": ("gender", "country", "city", "income_level", "preferred_category", "loyalty_tier"),
}

# Foreign keys checked by the orphan audits: child table -> ((column, parent table), ...).
AUDITED_REFERENCES: dict[str, tuple[tuple[str, str], ...]] = {
    "interaction_info": (("product_id", "product_info"), ("session_id", "session_info"),
                         ("user_id", "user_info")),
    "purchase_info": (("product_id", "product_info"), ("session_id", "session_info"),
                      ("user_id", "user_info")),
    "review_info": (("product_id", "product_info"), ("user_id", "user_info")),
}
