"""Validation and reconciliation jobs over the raw tables in `root`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import checks, reports
from souk.operators.finance import KNOWN_ISSUES
from souk.plans.layers import dataset_folder, dealt_by_order, publish_tables, published_layers
from souk.sources.layers import publish_layer, version_dir
from souk.plans.loading import load_model


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the published raw and curated layers for the seven row-preserving tables."""
    return checks.layer_row_counts(*published_layers(spark, root))


def dimension_validation(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the category and coordinate dimensions of the curated model."""
    return checks.dimension_validation(load_model(spark, root))


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Independent control totals over delivered orders."""
    return checks.control_totals(load_model(spark, root))


def required_field_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing a required field in customers, orders and items."""
    return checks.required_field_validation(load_model(spark, root))


def relationship_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose foreign key finds no parent, for four relationships."""
    return checks.relationship_validation(load_model(spark, root))


def geo_coverage_validation(spark: SparkSession, root: str) -> DataFrame:
    """Customer and seller ZIP prefixes missing from consolidated coordinates."""
    return checks.geo_coverage_validation(load_model(spark, root))


def analytics_layer_validation(spark: SparkSession, root: str) -> DataFrame:
    """All layer validations as one long table: (validation, subject, measure, value)."""
    raw, m = published_layers(spark, root)

    def long(df: DataFrame, validation: str, subject, measures: list[str]) -> DataFrame:
        return df.select(
            F.lit(validation).alias("validation"),
            subject.alias("subject"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("long").alias("value")) for c in measures])).alias("x"),
        ).select("validation", "subject", "x.measure", "x.value")

    parts = [
        long(checks.layer_row_counts(raw, m), "layer_row_counts", F.col("table_name"), ["raw_rows", "analytics_rows"]),
        long(
            checks.dimension_validation(m),
            "dimension_validation",
            F.lit("dimensions"),
            [
                "categories",
                "untranslated_categories",
                "products_with_unknown_category",
                "geolocation_rows",
                "distinct_geolocation_zips",
                "repeated_geolocation_zips",
            ],
        ),
        long(checks.required_field_validation(m), "required_field_validation", F.col("table_name"), ["rows_with_missing_required"]),
        long(checks.relationship_validation(m), "relationship_validation", F.col("relationship"), ["unmatched_rows"]),
        long(checks.geo_coverage_validation(m), "geo_coverage_validation", F.col("side"), ["distinct_zips", "missing_zips"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_coverage_checks(spark: SparkSession, root: str) -> DataFrame:
    """4 checks on delivered orders lacking items, payments or buyers and on join duplication."""
    return checks.order_coverage_checks(load_model(spark, root))


def monthly_checks(spark: SparkSession, root: str) -> DataFrame:
    """6 checks that the monthly series adds up to the control totals."""
    return checks.monthly_checks(load_model(spark, root))


def product_checks(spark: SparkSession, root: str) -> DataFrame:
    """7 checks on category and product totals, categories per product and review coverage."""
    return checks.product_checks(load_model(spark, root))


def customer_checks(spark: SparkSession, root: str) -> DataFrame:
    """8 checks that buyer frequency and value reports reconcile with control totals."""
    return checks.customer_checks(load_model(spark, root))


def retention_checks(spark: SparkSession, root: str) -> DataFrame:
    """6 checks on new and returning buyers and the cohort triangle."""
    return checks.retention_checks(load_model(spark, root))


def rfm_checks(spark: SparkSession, root: str) -> DataFrame:
    """6 checks on the RFM table."""
    return checks.rfm_checks(load_model(spark, root))


def geography_checks(spark: SparkSession, root: str) -> DataFrame:
    """15 checks on state and city totals, missing places and distances."""
    return checks.geography_checks(load_model(spark, root))


def seller_checks(spark: SparkSession, root: str) -> DataFrame:
    """8 checks on seller totals, shares, ranks and concentration."""
    return checks.seller_checks(load_model(spark, root))


def payment_checks(spark: SparkSession, root: str) -> DataFrame:
    """13 checks reconciling payment method, installment and primary method reports."""
    return checks.payment_checks(load_model(spark, root))


def delivery_checks(spark: SparkSession, root: str) -> DataFrame:
    """16 checks on timestamps and monthly and state delivery totals."""
    return checks.delivery_checks(load_model(spark, root))


def freight_checks(spark: SparkSession, root: str) -> DataFrame:
    """6 checks that freight totals match overall and by state."""
    return checks.freight_checks(load_model(spark, root))


def review_checks(spark: SparkSession, root: str) -> DataFrame:
    """14 checks on review coverage, score ranges and group reconciliation."""
    return checks.review_checks(load_model(spark, root))


def dashboard_order_checks(spark: SparkSession, root: str) -> DataFrame:
    """7 checks on the order mart's grain and additive totals."""
    return checks.dashboard_order_checks(load_model(spark, root))


def dashboard_item_checks(spark: SparkSession, root: str) -> DataFrame:
    """8 checks on the category and seller marts."""
    return checks.dashboard_item_checks(load_model(spark, root))


def dashboard_geography_checks(spark: SparkSession, root: str) -> DataFrame:
    """4 checks on distance flags and the order geography mart."""
    return checks.dashboard_geography_checks(load_model(spark, root))


def dashboard_payment_checks(spark: SparkSession, root: str) -> DataFrame:
    """6 checks on the payment and installment marts."""
    return checks.dashboard_payment_checks(load_model(spark, root))


def business_reconciliation_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the 109 named report checks over the curated layer; one result row per check.

    Issues that have been looked into are pinned by number and worth, so they
    show as KNOWN_DATA_ISSUE until they change.

    Each suite is written as its own table (a new version of the
    `reconciliation` layer), so suites run as separate jobs and the result is
    read back from storage: (suite, check_name, expected_value, actual_value,
    difference, status).
    """
    m = dealt_by_order(published_layers(spark, root)[1])
    suites = {name: fn(m, known=KNOWN_ISSUES) for name, fn in checks.REPORT_CHECK_SUITES.items()}
    folder = dataset_folder(spark, root)
    version = publish_layer(spark, suites, folder, "reconciliation")
    base = version_dir(folder, "reconciliation", version)
    out = None
    for name in suites:
        part = spark.read.parquet(f"{base}/{name}").select(F.lit(name).alias("suite"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def business_reports_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the thirty-one reports over the curated layer and store each by name.

    Returns (report_name, rows) read back from the written `reports` layer version.
    """
    m = dealt_by_order(published_layers(spark, root)[1])
    return publish_tables(
        spark, root, "reports", {name: fn(m) for name, fn in reports.REPORTS.items()}, label="report_name"
    )

