"""Profiling jobs over the raw tables in `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.catalog import RAW_KEYS
from souk.operators import quality
from souk.plans.loading import load_raw


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows and declared columns of each raw table."""
    return quality.table_overview(load_raw(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts and percent per column of every raw table."""
    return quality.null_profile(load_raw(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row repeats per raw table."""
    return quality.duplicate_rows(load_raw(spark, root))


def key_check(spark: SparkSession, root: str) -> DataFrame:
    """Health of the declared key of the eight keyed raw tables."""
    return quality.key_check(load_raw(spark, root))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct child keys without a parent for the six raw relationships."""
    return quality.orphan_keys(load_raw(spark, root))


def childless_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parent keys without a child for the six raw relationships."""
    return quality.childless_keys(load_raw(spark, root))


def lookup_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Untranslated categories and ZIP prefixes without coordinates."""
    return quality.lookup_gaps(load_raw(spark, root))


def relationship_profile(spark: SparkSession, root: str) -> DataFrame:
    """Child rows and matched and unmatched keys per raw relationship."""
    return quality.relationship_profile(load_raw(spark, root))


def key_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """How often buyer, order, review and ZIP keys repeat."""
    return quality.key_multiplicity(load_raw(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency tables of status, payment type, score, installments and items per order."""
    return quality.marketplace_value_counts(load_raw(spark, root))


def co_missing(spark: SparkSession, root: str) -> DataFrame:
    """Products missing whole groups of attributes."""
    return quality.co_missing(load_raw(spark, root)["products"])


def column_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Min, max and distinct counts of numeric and time columns."""
    return quality.column_ranges(load_raw(spark, root))


def dependency_violations(spark: SparkSession, root: str) -> DataFrame:
    """ZIP prefixes mapping to several cities or states in raw coordinates."""
    return quality.dependency_violations(load_raw(spark, root)["geolocation"])


def source_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw-layer profile as one long table: (profile, subject, measure, value).

    Sizes, missing values, repeated rows, key health, orphans, childless
    parents, relationship coverage and lookup gaps for every table and
    relationship, in one job.
    """
    raw = load_raw(spark, root)

    def long(df: DataFrame, profile: str, subject, measures: list[str]) -> DataFrame:
        return df.select(
            F.lit(profile).alias("profile"),
            subject.alias("subject"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])).alias("x"),
        ).select("profile", "subject", "x.measure", "x.value")

    parts = [
        long(quality.table_overview(raw), "table_overview", F.col("table_name"), ["row_count", "column_count"]),
        long(
            quality.null_profile(raw),
            "null_profile",
            F.concat_ws(".", "table_name", "column_name"),
            ["missing_count", "missing_percent"],
        ),
        long(quality.duplicate_rows(raw), "duplicate_rows", F.col("table_name"), ["total_rows", "distinct_rows", "duplicate_rows"]),
        long(
            quality.key_check(raw, RAW_KEYS),
            "key_check",
            F.col("table_name"),
            ["total_rows", "null_key_rows", "distinct_keys", "duplicate_key_rows"],
        ),
        long(quality.orphan_keys(raw), "orphan_keys", F.col("relationship"), ["orphan_keys"]),
        long(quality.childless_keys(raw), "childless_keys", F.col("relationship"), ["childless_keys"]),
        long(
            quality.relationship_profile(raw),
            "relationship_profile",
            F.col("relationship"),
            ["child_rows", "unique_child_keys", "unmatched_child_keys", "parent_keys_without_child"],
        ),
        long(
            quality.lookup_gaps(raw).groupBy("gap_type").agg(F.count(F.lit(1)).alias("missing_values")),
            "lookup_gaps",
            F.col("gap_type"),
            ["missing_values"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


