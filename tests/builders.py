"""Small hand-built marketplace tables for edge-case tests.

Every id, place and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from souk.catalog import RAW_SCHEMAS, RAW_TABLES
from souk.operators.curate import curate


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def order(oid, cid, status="delivered", purchase="2022-01-10 10:00:00", approved="2022-01-10 12:00:00",
          carrier="2022-01-11 10:00:00", delivered="2022-01-15 10:00:00", estimated="2022-01-20 00:00:00"):
    return (oid, cid, status, ts(purchase), approved and ts(approved), carrier and ts(carrier),
            delivered and ts(delivered), estimated and ts(estimated))


def customer(cid, buyer, zip_="01000", city="alpha", state="AA"):
    return (cid, buyer, zip_, city, state)


def item(oid, n, pid="p1", sid="s1", price=10, freight=1):
    return (oid, n, pid, sid, ts("2022-01-12 00:00:00"), money(price), money(freight))


def payment(oid, seq, kind="credit_card", inst=1, value=10):
    return (oid, seq, kind, inst, money(value))


def review(rid, oid, score=5, message=None):
    return (rid, oid, score, None, message, ts("2022-01-21 00:00:00"), ts("2022-01-22 00:00:00"))


def product(pid, category="cat_a"):
    return (pid, category, 10, 100, 1, 500, 10, 10, 10)


def seller(sid, zip_="02000", city="beta", state="BB"):
    return (sid, zip_, city, state)


def geo(zip_, lat, lng, city="alpha", state="AA"):
    return (zip_, float(lat), float(lng), city, state)


def raw_tables(spark, **rows):
    """Raw DataFrames in their declared schemas; tables not given are empty."""
    return {t: spark.createDataFrame(rows.get(t, []), RAW_SCHEMAS[t]) for t in RAW_TABLES}


def model(spark, **rows):
    return curate(raw_tables(spark, **rows))
