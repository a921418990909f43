"""Layer publishing, typed CSV reading and the curated audit."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from souk.functions.lineage import dealt
from souk.operators import checks
from souk.operators.curate import audit_constraints
from souk.operators.explore import order_features
from souk.operators.marts import dashboard_order_sellers, dashboard_orders, order_delivered_counts
from souk.operators.model import Model
from souk.plans.layers import ConstraintViolation, curated_layer_publish, dataset_folder, dealt_by_order, order_buckets, published_layers
from souk.sources.layers import current_version, publish_layer, read_layer
from souk.sources.raw import read_csv_table
from tests.builders import customer, model, order, raw_tables


def test_failed_publish_keeps_the_previous_version(spark):
    root = tempfile.mkdtemp(prefix="souk-layer-")
    good = publish_layer(spark, {"t": spark.range(3)}, root, "demo")

    def refuse(_base):
        raise RuntimeError("audit failed")

    with pytest.raises(RuntimeError):
        publish_layer(spark, {"t": spark.range(5)}, root, "demo", audit=refuse)
    assert current_version(spark, root, "demo") == good
    assert read_layer(spark, root, "demo", ["t"])["t"].count() == 3
    newer = publish_layer(spark, {"t": spark.range(7)}, root, "demo")
    assert current_version(spark, root, "demo") == newer
    assert read_layer(spark, root, "demo", ["t"])["t"].count() == 7


def test_csv_keeps_zip_zeros_quoted_newlines_and_empty_text(spark):
    folder = tempfile.mkdtemp(prefix="souk-csv-")
    # made-up customer rows: a quoted line break, a quoted empty city and an unquoted empty state
    with open(f"{folder}/customers.csv", "w") as fh:
        fh.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n')
        fh.write('c1,b1,01037,"sao\npaulo",SP\n')
        fh.write('c2,b2,02000,"",\n')
    rows = {r["customer_id"]: r for r in read_csv_table(spark, folder, "customers").collect()}
    assert len(rows) == 2
    assert rows["c1"]["customer_zip_code_prefix"] == "01037" and rows["c1"]["customer_city"] == "sao\npaulo"
    assert rows["c2"]["customer_city"] == "" and rows["c2"]["customer_state"] is None


def test_csv_with_a_bad_value_fails(spark):
    folder = tempfile.mkdtemp(prefix="souk-csv-")
    with open(f"{folder}/payments.csv", "w") as fh:
        fh.write("order_id,payment_sequential,payment_type,payment_installments,payment_value\n")
        fh.write("o1,one,credit_card,1,10.00\n")
    with pytest.raises(Exception):
        read_csv_table(spark, folder, "payments").collect()


def test_audit_counts_each_kind_of_violation(spark):
    m = model(
        spark,
        market_orders=[order("o1", "c1"), order("o1", "c1"), order("o2", "missing")],
        customers=[customer("c1", "b1")],
    )
    got = {r["constraint_name"]: r["violations"] for r in audit_constraints(m).collect()}
    assert got["market_orders.pk"] == 1
    assert got["market_orders.fk.customer_id"] == 1
    assert got["customers.pk"] == 0 and got["market_orders.not_null"] == 0
    assert all(v >= 0 for v in got.values())


def test_parquet_source_with_a_value_that_does_not_fit_fails(spark):
    from souk.sources.raw import read_table

    folder = tempfile.mkdtemp(prefix="souk-parquet-")
    # made-up payment rows whose installment count is stored as text
    bad = spark.createDataFrame(
        [("o1", 1, "credit_card", "two", "10.00")],
        "order_id string, payment_sequential int, payment_type string, payment_installments string, payment_value string",
    )
    bad.write.parquet(f"{folder}/payments.parquet")
    with pytest.raises(Exception, match="does not fit"):
        read_table(spark, folder, "payments").collect()
    good = spark.createDataFrame(
        [("o1", 1, "credit_card", "2", "10.00")],
        "order_id string, payment_sequential int, payment_type string, payment_installments string, payment_value string",
    )
    good.write.parquet(f"{folder}/ok/payments.parquet")
    row = read_table(spark, f"{folder}/ok", "payments").first()
    assert row["payment_installments"] == 2 and str(row["payment_value"]) == "10.00"


@pytest.mark.parametrize("column, kind, value", [("payment_installments", "double", 2.7), ("payment_value", "double", 10.005)])
def test_a_number_that_would_be_cut_or_rounded_stops_the_load(spark, column, kind, value):
    from souk.sources.raw import read_table

    folder = tempfile.mkdtemp(prefix="souk-parquet-")
    row = {"order_id": "o1", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 1.0, "payment_value": 10.1}
    fits = spark.createDataFrame([row], "order_id string, payment_sequential int, payment_type string, payment_installments double, payment_value double")
    fits.write.parquet(f"{folder}/good/payments.parquet")
    assert str(read_table(spark, f"{folder}/good", "payments").first()["payment_value"]) == "10.10"
    fits.withColumn(column, F.lit(value).cast(kind)).write.parquet(f"{folder}/bad/payments.parquet")
    with pytest.raises(Exception, match="does not fit"):
        read_table(spark, f"{folder}/bad", "payments").collect()


def test_layer_counts_notice_a_row_missing_from_a_written_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw, curated = published_layers(spark, root)
    counts = {r["table_name"]: (r["raw_rows"], r["analytics_rows"]) for r in checks.layer_row_counts(raw, curated).collect()}
    assert all(a == b for a, b in counts.values())
    short = dict(curated.tables(), sellers=curated.sellers.limit(counts["sellers"][0] - 1))
    row = checks.layer_row_counts(raw, Model.from_tables(short)).where("table_name = 'sellers'").first()
    assert row["raw_rows"] == row["analytics_rows"] + 1


def test_a_broken_key_refuses_the_curated_layer(spark):
    root = tempfile.mkdtemp(prefix="souk-raw-")
    # made-up sources in which a customer is listed twice
    tables = raw_tables(spark, market_orders=[order("o1", "c1")], customers=[customer("c1", "b1"), customer("c1", "b2")])
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    with pytest.raises(ConstraintViolation, match="customers.pk"):
        curated_layer_publish(spark, root)
    assert current_version(spark, dataset_folder(spark, root), "curated") is None


def test_order_rows_meet_without_a_shuffle(spark, data_dir):
    _, m = published_layers(spark, f"{data_dir}/sf0.001")
    laid = dealt_by_order(m)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for frame in (order_features, dashboard_orders, dashboard_order_sellers):
            assert sorted(map(str, frame(laid).collect())) == sorted(map(str, frame(m).collect()))
        counts = dealt(order_delivered_counts(laid), "order_id", order_buckets(m))
        mart = dashboard_orders(laid, counts)
        assert sorted(map(str, mart.collect())) == sorted(map(str, dashboard_orders(m).collect()))
        assert "Exchange" not in mart._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" in order_features(m)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in order_features(laid)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
