"""Orders and buyers over time: the daily backlog, and how long buyers take to return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.blocks import CANCELED, DELIVERED, delivered_orders
from souk.operators.model import Model

STAGES = ("awaiting_approval", "awaiting_carrier", "in_transit")


def fulfillment_backlog(m: Model) -> DataFrame:
    """One row per day between the first and last purchase: open orders by stage, and overdue ones.

    An order enters and leaves each stage on a day; these changes are summed by
    day and then over the days, so orders are never joined with days. Orders
    whose end is unknown (canceled, unavailable, delivered without a date) are
    left out.
    """
    day = {name: F.to_date(column) for name, column in (
        ("bought", "order_purchase_timestamp"), ("approved", "order_approved_at"), ("shipped", "order_delivered_carrier_date"),
        ("delivered", "order_delivered_customer_date"), ("due", "order_estimated_delivery_date"),
    )}
    status = F.coalesce("order_status", F.lit(""))
    ends = ~status.isin(CANCELED, "unavailable") & ~((status == DELIVERED) & F.col("order_delivered_customer_date").isNull())
    orders = m.orders.where(ends).select(*[c.alias(n) for n, c in day.items()])

    def change(on: Column, **by: int) -> Column:
        return F.struct(on.alias("day"), *[F.lit(by.get(c, 0)).alias(c) for c in ("purchased_orders", "delivered_orders", *STAGES, "overdue_orders")])

    def within(start: Column, end: Column, count: str) -> list[Column]:
        """Changes of a count by an order that has it from day `start` until day `end`, if ever; a NULL end never comes."""
        real = end.isNull() | (start < end)
        return [F.when(real, change(start, **{count: 1})), F.when(real & end.isNotNull(), change(end, **{count: -1}))]

    bought, delivered = F.col("bought"), F.col("delivered")
    leaves = F.least("shipped", "delivered")
    changes = [
        change(bought, purchased_orders=1),
        F.when(delivered.isNotNull(), change(delivered, delivered_orders=1)),
        *within(bought, F.least("approved", leaves), "awaiting_approval"),
        *[F.when(F.col("approved").isNotNull(), c) for c in within(F.greatest("bought", "approved"), leaves, "awaiting_carrier")],
        *[F.when(F.col("shipped").isNotNull(), c) for c in within(F.greatest("bought", "shipped"), delivered, "in_transit")],
        *[F.when(F.col("due").isNotNull(), c) for c in within(F.greatest("bought", F.date_add("due", 1)), delivered, "overdue_orders")],
    ]
    daily = orders.select(F.explode(F.array_compact(F.array(*changes))).alias("c")).groupBy("c.day").agg(
        *[F.sum(f"c.{c}").alias(c) for c in ("purchased_orders", "delivered_orders", *STAGES, "overdue_orders")]
    )
    span = m.orders.agg(F.min(day["bought"]).alias("first"), F.max(day["bought"]).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # one row per day of the shop's history
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    summed = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c)
    return (
        days.join(daily, "day", "left")
        .select("day", count("purchased_orders"), count("delivered_orders"), *[summed(c) for c in STAGES], summed("overdue_orders"))
        .select("day", "purchased_orders", "delivered_orders", sum((F.col(c) for c in STAGES[1:]), F.col(STAGES[0])).alias("open_orders"), *STAGES, "overdue_orders")
        .orderBy("day")
    )


def time_to_second_order(m: Model) -> DataFrame:
    """The Kaplan-Meier estimate of buyers who have returned, by days since their first delivered order.

    Buyers who have not returned are watched until the latest purchase, so
    recent ones count only for the days that they have had.
    """
    buyers = m.customers.select("customer_id", F.col("customer_unique_id").alias("buyer")).where("buyer is not null")
    # a buyer has at most one row per day, even one who buys all the time
    days = (
        delivered_orders(m).join(buyers, "customer_id")
        .groupBy("buyer", F.to_date("order_purchase_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    )
    first = days.groupBy("buyer").agg(F.array_sort(F.collect_list(F.struct("day", "orders"))).alias("seen")).select(
        F.col("seen")[0]["day"].alias("start"),
        F.when(F.col("seen")[0]["orders"] > 1, F.col("seen")[0]["day"]).otherwise(F.get("seen", F.lit(1))["day"]).alias("second"),
    )
    end = days.agg(F.max("day").alias("_end"))
    waits = first.crossJoin(F.broadcast(end)).groupBy(F.datediff(F.coalesce("second", "_end"), "start").alias("days")).agg(
        F.count(F.lit(1)).alias("_buyers"), F.count("second").alias("returning_buyers")
    )
    # one row per number of days
    later, so_far = (Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0) for order in (F.desc("days"), F.asc("days")))
    at_risk = waits.withColumn("buyers_at_risk", F.sum("_buyers").over(later)).where("returning_buyers > 0")
    staying = 1 - F.col("returning_buyers") / F.col("buyers_at_risk")
    return at_risk.select(
        F.col("days").cast("int"), "buyers_at_risk", "returning_buyers", (1 - F.product(staying).over(so_far)).alias("returned_share")
    ).orderBy("days")
