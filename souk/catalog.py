"""Declared schemas, keys, relationships and required fields of the model.

One catalog drives ingest, profiling, curation audits and checks, so the
model is declared once and never inferred from data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)

RAW_TABLES = (
    "market_orders",
    "customers",
    "order_items",
    "products",
    "sellers",
    "payments",
    "reviews",
    "categories",
    "geolocation",
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "market_orders": _schema(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "customers": _schema(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", STR),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    "order_items": _schema(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "products": _schema(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_lenght", INT),
        ("product_description_lenght", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    "sellers": _schema(
        ("seller_id", STR),
        ("seller_zip_code_prefix", STR),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    "payments": _schema(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    "reviews": _schema(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "categories": _schema(
        ("product_category_name", STR),
        ("product_category_name_english", STR),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", STR),
        ("geolocation_lat", DBL),
        ("geolocation_lng", DBL),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ),
}

# Primary keys of the raw tables that declare one (raw geolocation has none).
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "market_orders": ("order_id",),
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id", "order_id"),
    "categories": ("product_category_name",),
}

# Curated keys: the raw ones plus consolidated geolocation on its ZIP prefix.
CURATED_KEYS: dict[str, tuple[str, ...]] = {
    **RAW_KEYS,
    "geolocation": ("geolocation_zip_code_prefix",),
}


@dataclass(frozen=True)
class Relationship:
    """A child column that refers to a parent key."""

    child: str
    child_column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.child_column}"


# The six raw relationships, child first.
RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("market_orders", "customer_id", "customers", "customer_id"),
    Relationship("order_items", "order_id", "market_orders", "order_id"),
    Relationship("payments", "order_id", "market_orders", "order_id"),
    Relationship("reviews", "order_id", "market_orders", "order_id"),
    Relationship("order_items", "product_id", "products", "product_id"),
    Relationship("order_items", "seller_id", "sellers", "seller_id"),
)

# Foreign keys enforced on the curated layer (a NULL child is allowed).
CURATED_FOREIGN_KEYS: tuple[Relationship, ...] = RELATIONSHIPS + (
    Relationship("products", "product_category_name", "categories", "product_category_name"),
)

# Curated columns that may hold NULL; every other curated column is required.
CURATED_NULLABLE: dict[str, frozenset[str]] = {
    "market_orders": frozenset(
        {"order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"}
    ),
    "reviews": frozenset({"review_comment_title", "review_comment_message"}),
    "products": frozenset(
        {
            "product_category_name",
            "product_name_length",
            "product_description_length",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        }
    ),
    "categories": frozenset({"product_category_name_english"}),
}

# The two misspelt raw columns renamed by curation.
PRODUCT_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def curated_columns(table: str) -> list[str]:
    names = RAW_SCHEMAS[table].fieldNames()
    if table == "products":
        names = [PRODUCT_RENAMES.get(n, n) for n in names]
    return names


def required_columns(table: str) -> list[str]:
    """Curated columns that must not be NULL."""
    optional = CURATED_NULLABLE.get(table, frozenset())
    return [c for c in curated_columns(table) if c not in optional]
