"""Curation: from the raw layer to the constraint-checked model.

Customers, sellers, orders, items, payments and reviews are copied
unchanged. Products get their two misspelt columns renamed, the category
lookup is completed with every category in use, and raw coordinate
observations are consolidated to one point per ZIP prefix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.catalog import (
    CURATED_FOREIGN_KEYS,
    CURATED_KEYS,
    PRODUCT_RENAMES,
    RAW_TABLES,
    required_columns,
)
from souk.functions.lineage import cut
from souk.functions.quantiles import percentiles
from souk.operators.model import Model

ZIP = "geolocation_zip_code_prefix"


def curate_products(products: DataFrame) -> DataFrame:
    """Rename product_name_lenght / product_description_lenght to *_length."""
    return products.withColumnsRenamed(PRODUCT_RENAMES)


def complete_categories(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Every category name in the lookup or in use by a product.

    Untranslated names keep a NULL English name. Names compare exactly. A
    name listed twice in the lookup keeps its smallest English name, so the
    result stays one row per name.
    """
    lookup = categories.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category_name_english")
    )
    used = products.select("product_category_name").where(F.col("product_category_name").isNotNull())
    names = categories.select("product_category_name").union(used).distinct()
    return names.join(lookup, "product_category_name", "left")


def consolidate_geolocation(geo: DataFrame) -> DataFrame:
    """One point, city and state per ZIP prefix.

    Exact repeated rows are dropped first (NULLs equal). Latitude and
    longitude are independent interpolated medians; city and state are the
    most frequent (city, state) pair, ties by city then state in ascending
    binary order (NULLs last). No bounds or state test is applied. The hot
    ZIP case is handled by the range-bucketed exact median and by map-side
    combined pair counts.
    """
    # the de-duplicated rows feed two branches (medians and mode): store them once
    distinct_rows = cut(geo.distinct())
    coords = distinct_rows.select(
        ZIP,
        F.explode(
            F.array(
                F.struct(F.lit("lat").alias("axis"), F.col("geolocation_lat").alias("v")),
                F.struct(F.lit("lng").alias("axis"), F.col("geolocation_lng").alias("v")),
            )
        ).alias("c"),
    ).select(ZIP, "c.axis", "c.v")
    med = percentiles(coords, "v", [0.5], ["median"], by=[ZIP, "axis"]).groupBy(ZIP).agg(
        F.max(F.when(F.col("axis") == "lat", F.col("median"))).alias("geolocation_lat"),
        F.max(F.when(F.col("axis") == "lng", F.col("median"))).alias("geolocation_lng"),
    )
    pairs = distinct_rows.groupBy(ZIP, "geolocation_city", "geolocation_state").agg(F.count(F.lit(1)).alias("n"))
    mode = pairs.groupBy(ZIP).agg(
        F.min(
            F.struct(
                (-F.col("n")).alias("neg_n"),
                F.col("geolocation_city").isNull().alias("city_null"),
                F.col("geolocation_city").alias("city"),
                F.col("geolocation_state").isNull().alias("state_null"),
                F.col("geolocation_state").alias("state"),
            )
        ).alias("m")
    )
    return mode.join(med, ZIP, "left").select(
        ZIP,
        "geolocation_lat",
        "geolocation_lng",
        F.col("m.city").alias("geolocation_city"),
        F.col("m.state").alias("geolocation_state"),
    )


def curate(raw: Mapping[str, DataFrame]) -> Model:
    """The curated model from the nine raw tables (lazy; nothing is written).

    Each curated table is derived on first use, so a job reads only the raw
    tables it needs.
    """
    return Model(
        orders=lambda: raw["market_orders"],
        customers=lambda: raw["customers"],
        items=lambda: raw["order_items"],
        products=lambda: curate_products(raw["products"]),
        sellers=lambda: raw["sellers"],
        payments=lambda: raw["payments"],
        reviews=lambda: raw["reviews"],
        categories=lambda: complete_categories(raw["categories"], raw["products"]),
        # one row per ZIP prefix, read by many joins: consolidated once, on first use
        geolocation=lambda: cut(consolidate_geolocation(raw["geolocation"])),
    )


def _pk_violations(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows with a NULL key part plus rows beyond the first per complete key."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(~complete, F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(complete, F.col("n") - 1)), F.lit(0)).alias("extra_rows"),
    ).select((F.col("null_rows") + F.col("extra_rows")).cast("long").alias("violations"))


def audit_constraints(m: Model) -> DataFrame:
    """Violations of every primary key, foreign key and required-field rule.

    One row per constraint: '<table>.pk', '<table>.fk.<column>' and
    '<table>.not_null'. A NULL foreign key is allowed. Any count above 0
    must block publishing the layer.
    """
    tables = m.tables()
    parts: list[DataFrame] = []
    for table in RAW_TABLES:
        parts.append(
            _pk_violations(tables[table], CURATED_KEYS[table]).select(
                F.lit(f"{table}.pk").alias("constraint_name"), "violations"
            )
        )
    for rel in CURATED_FOREIGN_KEYS:
        child = tables[rel.child].where(F.col(rel.child_column).isNotNull())
        parent = tables[rel.parent].select(F.col(rel.parent_column).alias(rel.child_column)).distinct()
        parts.append(
            child.join(parent, rel.child_column, "left_anti")
            .agg(F.count(F.lit(1)).cast("long").alias("violations"))
            .select(F.lit(f"{rel.child}.fk.{rel.child_column}").alias("constraint_name"), "violations")
        )
    for table in RAW_TABLES:
        cols = required_columns(table)
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        parts.append(
            tables[table]
            .agg(F.count_if(cond).cast("long").alias("violations"))
            .select(F.lit(f"{table}.not_null").alias("constraint_name"), "violations")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

