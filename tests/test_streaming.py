"""Streamed intake: waiting rows, arrival order, stops and restarts."""

from __future__ import annotations

import random

import pytest

from souk.plans import layers
from souk.streaming.ingest import STREAMED, accepted_rows, ingest, ingested, intake_totals, waiting_rows
from tests.builders import customer, item, order, payment, product, raw_tables, review, seller

# two orders are sound, o3 has an unknown customer, and o9 never arrives
ROWS = {
    "market_orders": [order("o1", "c1"), order("o2", "c2"), order("o3", "nobody")],
    "order_items": [item("o1", 1), item("o1", 2, pid="gone"), item("o2", 1, sid="gone"), item("o3", 1), item("o9", 1), item("o9", 2, pid="gone")],
    "payments": [payment("o1", 1), payment("o2", 1), payment("o3", 1), payment("o9", 1)],
    "reviews": [review("r1", "o1"), review("r1", "o2"), review("r2", "o3")],
}
STATUS = {
    "market_orders": ["sound", "sound", "unknown_customer"],
    "order_items": ["order_not_accepted", "sound", "unknown_product", "unknown_seller"],
    "payments": ["order_not_accepted", "sound", "sound"],
    "reviews": ["order_not_accepted", "sound", "sound"],
}


def _arrive(tables, folder, rows):
    """Add rows to the sources in files of one row."""
    for table in STREAMED:
        some = tables[table].where("false") if not rows.get(table) else tables[table].sparkSession.createDataFrame(rows[table], tables[table].schema)
        some.repartition(max(1, len(rows.get(table, [])))).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _known(spark):
    return raw_tables(spark, customers=[customer("c1", "b1"), customer("c2", "b2")], products=[product("p1")], sellers=[seller("s1")])


@pytest.mark.parametrize("seed", [1, 2])
def test_arrival_order_and_restarts_change_nothing(spark, tmp_path, seed):
    known, root, target = _known(spark), str(tmp_path / "sources"), str(tmp_path / "target")
    rng = random.Random(seed)
    parts = [{t: [] for t in STREAMED} for _ in range(2)]
    for table, rows in ROWS.items():
        for row in rows:
            rng.choice(parts)[table].append(row)
    for part in parts:
        _arrive(known, root, part)
        ingest(spark, root, target, known, files_per_batch=rng.choice([1, 2, 100]))
    ingest(spark, root, target, known)  # nothing new: nothing is repeated
    for table in STREAMED:
        assert sorted(r["status"] for r in ingested(spark, target, table).collect()) == STATUS[table]
    assert [tuple(r) for r in accepted_rows(spark, target, "order_items").collect()] == [item("o1", 1)]


def test_rows_wait_for_their_order(spark, tmp_path):
    known, root, target = _known(spark), str(tmp_path / "sources"), str(tmp_path / "target")

    def totals():
        ingest(spark, root, target, known)
        arrived = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in STREAMED}
        waiting = {t: waiting_rows(arrived, t) for t in STREAMED if t != "market_orders"}
        return {r[0]: (r[1], r[2]) for r in intake_totals(spark, target, waiting).collect()}

    _arrive(known, root, {"order_items": [item("o1", 1), item("o2", 1)], "payments": [payment("o1", 1)]})
    assert totals() == {"market_orders": (0, 0), "order_items": (0, 2), "payments": (0, 1), "reviews": (0, 0)}
    _arrive(known, root, {"market_orders": [order("o1", "c1")]})
    assert totals() == {"market_orders": (1, 0), "order_items": (1, 1), "payments": (1, 0), "reviews": (0, 0)}


def test_a_batch_that_fails_is_taken_in_again(spark, tmp_path):
    known, root, target = _known(spark), str(tmp_path / "sources"), str(tmp_path / "target")
    _arrive(known, root, ROWS)
    unreadable = {**known, "products": known["products"].selectExpr("raise_error('lost') AS product_id")}
    with pytest.raises(Exception, match="lost"):
        ingest(spark, root, target, unreadable)
    ingest(spark, root, target, known)
    for table in STREAMED:
        assert sorted(r["status"] for r in ingested(spark, target, table).collect()) == STATUS[table]


def test_the_job_can_be_run_again(spark, data_dir):
    first, again = (layers.streaming_curated_ingest(spark, f"{data_dir}/sf0.001").collect() for _ in range(2))
    assert first == again and len(first) == 4
