"""Profiling and data-quality operators over raw tables.

All are generic over any DataFrame and driven by the catalog. Each profile
is one aggregate per table (many measures in one scan) and results are
unioned into one long table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.catalog import RAW_KEYS, RELATIONSHIPS, Relationship
from souk.functions.numeric import pct


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and declared columns per table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
            )
            for name, df in tables.items()
        ]
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): declared type, NULL count and percent of the table's rows."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(df.columns)],
        )
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"m{i}").cast("long").alias("missing_count"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("s")
        parts.append(
            counts.select("_rows", stack).select(
                F.lit(name).alias("table_name"),
                "s.column_name",
                "s.data_type",
                "s.missing_count",
                pct("s.missing_count", "_rows").alias("missing_percent"),
            )
        )
    return _union(parts)


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Whole-row repeats per table; NULLs in the same column compare equal."""
    parts = []
    for name, df in tables.items():
        total = df.agg(F.count(F.lit(1)).alias("total_rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            total.crossJoin(distinct).select(
                F.lit(name).alias("table_name"),
                F.col("total_rows").cast("long"),
                F.col("distinct_rows").cast("long"),
                (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
            )
        )
    return _union(parts)


def key_check(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = RAW_KEYS) -> DataFrame:
    """Health of each declared key: NULL parts, distinct complete keys and repeated key rows."""
    parts = []
    for name, cols in keys.items():
        if name not in tables:
            continue
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        per_key = tables[name].groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
                F.coalesce(F.sum(F.when(~complete, F.col("n"))), F.lit(0)).alias("null_key_rows"),
                F.count_if(complete).alias("distinct_keys"),
                F.coalesce(F.sum(F.when(complete, F.col("n") - 1)), F.lit(0)).alias("duplicate_key_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                *[F.col(c).cast("long") for c in ("total_rows", "null_key_rows", "distinct_keys", "duplicate_key_rows")],
            )
        )
    return _union(parts)


def _keys(df: DataFrame, col: str, name: str = "k") -> DataFrame:
    return df.select(F.col(col).alias(name)).distinct()


def orphan_keys(tables: Mapping[str, DataFrame], rels: Sequence[Relationship] = RELATIONSHIPS) -> DataFrame:
    """Distinct child values (NULL counting as one) absent from the parent's values."""
    parts = []
    for r in rels:
        child = _keys(tables[r.child], r.child_column)
        parent = _keys(tables[r.parent], r.parent_column)
        parts.append(
            child.subtract(parent).agg(F.count(F.lit(1)).cast("long").alias("orphan_keys")).select(
                F.lit(r.name).alias("relationship"), "orphan_keys"
            )
        )
    return _union(parts)


def childless_keys(tables: Mapping[str, DataFrame], rels: Sequence[Relationship] = RELATIONSHIPS) -> DataFrame:
    """Distinct parent values (NULL counting as one) that no child row references."""
    parts = []
    for r in rels:
        child = _keys(tables[r.child], r.child_column)
        parent = _keys(tables[r.parent], r.parent_column)
        parts.append(
            parent.subtract(child).agg(F.count(F.lit(1)).cast("long").alias("childless_keys")).select(
                F.lit(r.name).alias("relationship"), "childless_keys"
            )
        )
    return _union(parts)


def lookup_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Untranslated categories and customer or seller ZIP prefixes without coordinates."""
    cats = _keys(tables["categories"], "product_category_name")
    geo = _keys(tables["geolocation"], "geolocation_zip_code_prefix")

    def gaps(df: DataFrame, col: str, lookup: DataFrame, kind: str) -> DataFrame:
        vals = _keys(df, col).where(F.col("k").isNotNull())
        return vals.join(lookup, "k", "left_anti").select(F.lit(kind).alias("gap_type"), F.col("k").alias("value"))

    return _union(
        [
            gaps(tables["products"], "product_category_name", cats, "category"),
            gaps(tables["customers"], "customer_zip_code_prefix", geo, "customer_zip"),
            gaps(tables["sellers"], "seller_zip_code_prefix", geo, "seller_zip"),
        ]
    )


def relationship_profile(tables: Mapping[str, DataFrame], rels: Sequence[Relationship] = RELATIONSHIPS) -> DataFrame:
    """Child rows, distinct and unmatched child keys, and childless parent keys (NULL keys dropped)."""
    parts = []
    for r in rels:
        child_df = tables[r.child]
        rows = child_df.agg(F.count(F.lit(1)).alias("child_rows"))
        child = _keys(child_df, r.child_column).where(F.col("k").isNotNull()).withColumn("c", F.lit(True))
        parent = _keys(tables[r.parent], r.parent_column).where(F.col("k").isNotNull()).withColumn("p", F.lit(True))
        both = child.join(parent, "k", "full").agg(
            F.count("c").alias("unique_child_keys"),
            F.count_if(F.col("c").isNotNull() & F.col("p").isNull()).alias("unmatched_child_keys"),
            F.count_if(F.col("p").isNotNull() & F.col("c").isNull()).alias("parent_keys_without_child"),
        )
        parts.append(
            rows.crossJoin(both).select(
                F.lit(r.name).alias("relationship"),
                *[
                    F.col(c).cast("long")
                    for c in ("child_rows", "unique_child_keys", "unmatched_child_keys", "parent_keys_without_child")
                ],
            )
        )
    return _union(parts)


MULTIPLICITY_KEYS = (
    ("customers", "customer_unique_id"),
    ("order_items", "order_id"),
    ("payments", "order_id"),
    ("reviews", "order_id"),
    ("reviews", "review_id"),
    ("geolocation", "geolocation_zip_code_prefix"),
)


def key_multiplicity(tables: Mapping[str, DataFrame], keys=MULTIPLICITY_KEYS) -> DataFrame:
    """Distinct values, values on more than one row and the most rows for one value, per key."""
    parts = []
    for table, col in keys:
        per = tables[table].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per.agg(
                F.count(F.lit(1)).alias("distinct_keys"),
                F.count_if(F.col("n") > 1).alias("repeated_keys"),
                F.max("n").alias("max_rows_per_key"),
            ).select(
                F.lit(f"{table}.{col}").alias("key_name"),
                F.col("distinct_keys").cast("long"),
                F.col("repeated_keys").cast("long"),
                F.col("max_rows_per_key").cast("long"),
            )
        )
    return _union(parts)


def value_counts(df: DataFrame, col: str, attribute: str | None = None) -> DataFrame:
    """Frequency of each non-NULL value, as text."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("frequency"))
        .select(F.lit(attribute or col).alias("attribute"), "value", "frequency")
    )


def marketplace_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Frequency tables of order status, payment type, review score, installments and items per order."""
    items_per_order = tables["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("items_per_order"))
    return _union(
        [
            value_counts(tables["market_orders"], "order_status"),
            value_counts(tables["payments"], "payment_type"),
            value_counts(tables["reviews"], "review_score"),
            value_counts(tables["payments"], "payment_installments"),
            value_counts(items_per_order, "items_per_order"),
        ]
    )


PRODUCT_GROUPS = {
    "descriptive": (
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
    ),
    "physical": ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
}


def co_missing(df: DataFrame, groups: Mapping[str, Sequence[str]] = PRODUCT_GROUPS) -> DataFrame:
    """Rows where every column of a group is NULL, per group."""
    conds = {}
    for g, cols in groups.items():
        c = F.lit(True)
        for col in cols:
            c = c & F.col(col).isNull()
        conds[g] = c
    counts = df.agg(*[F.count_if(c).alias(f"g{i}") for i, c in enumerate(conds.values())])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(g).alias("column_group"), F.col(f"g{i}").cast("long").alias("rows_all_missing"))
                    for i, g in enumerate(conds)
                ]
            )
        ).alias("s")
    ).select("s.*")


RANGE_TABLES = ("market_orders", "order_items", "products", "payments", "reviews", "geolocation")


def _render(col: str, dtype: T.DataType):
    c = F.col(col)
    if isinstance(dtype, T.DecimalType):
        return c.cast("decimal(38,2)").cast("string")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def column_ranges(tables: Mapping[str, DataFrame], names: Sequence[str] = RANGE_TABLES) -> DataFrame:
    """Min, max (as text) and distinct count of numeric and timestamp columns; uniqueness."""
    numeric = (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType, T.TimestampNTZType, T.TimestampType)
    parts = []
    for name in names:
        df = tables[name]
        cols = [f for f in df.schema.fields if isinstance(f.dataType, numeric)]
        if not cols:
            continue
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.min(f.name).alias(f"min{i}") for i, f in enumerate(cols)],
            *[F.max(f.name).alias(f"max{i}") for i, f in enumerate(cols)],
            *[F.countDistinct(f.name).alias(f"d{i}") for i, f in enumerate(cols)],
        )
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        _render(f"min{i}", f.dataType).alias("min_value"),
                        _render(f"max{i}", f.dataType).alias("max_value"),
                        F.col(f"d{i}").cast("long").alias("distinct_values"),
                    )
                    for i, f in enumerate(cols)
                ]
            )
        ).alias("s")
        parts.append(
            agg.select("_rows", stack).select(
                F.lit(name).alias("table_name"),
                "s.column_name",
                "s.min_value",
                "s.max_value",
                "s.distinct_values",
                (F.col("s.distinct_values") == F.col("_rows")).alias("is_unique"),
            )
        )
    return _union(parts)


def dependency_violations(
    df: DataFrame, key: str = "geolocation_zip_code_prefix", dependents: Mapping[str, str] | None = None
) -> DataFrame:
    """Keys with more than one distinct dependent value (ZIP to city, ZIP to state)."""
    dependents = dependents or {"city": "geolocation_city", "state": "geolocation_state"}
    parts = []
    for label, col in dependents.items():
        pairs = df.where(F.col(key).isNotNull() & F.col(col).isNotNull()).select(key, col).distinct()
        per = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per.agg(F.count(F.lit(1)).alias("zips"), F.count_if(F.col("n") > 1).alias("violating_zips")).select(
                F.lit(label).alias("dependent"), F.col("zips").cast("long"), F.col("violating_zips").cast("long")
            )
        )
    return _union(parts)

