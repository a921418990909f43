"""Rank-correlation hypothesis tests with Holm adjustment.

Spearman's rho is the Pearson correlation of average ranks, ranked after
rows missing either variable are dropped. Tests are two-sided with Student
t; the pair-level distance test uses a cluster-robust error by order. All
statistics are distributed aggregates; only the final t tail probability is
evaluated by a small vectorised function on result rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.lineage import cut, stored
from souk.functions.quantiles import average_ranks, ranked_pairs, spearman
from souk.functions.stats import spearman_t, t_critical, t_two_sided_p
from souk.operators import explore, marts
from souk.operators.model import Model


def delivery_review_sample(m: Model, features: DataFrame | None = None) -> DataFrame:
    """Delivered orders with a review score and both delivery and estimated dates."""
    f = features if features is not None else explore.order_features(m)
    o = m.orders.select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    return (
        f.join(o, "order_id")
        .where(
            F.col("avg_review_score").isNotNull()
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .drop("order_delivered_customer_date", "order_estimated_delivery_date")
    )


def geo_pairs_sample(m: Model, pairs: DataFrame | None = None) -> DataFrame:
    """Valid delivered (order, seller) pairs with distance and summed freight."""
    pairs = pairs if pairs is not None else explore.delivered_pairs(m)
    return pairs.where("has_valid_geolocation")


def distance_delivery_sample(m: Model, pairs: DataFrame | None = None, features: DataFrame | None = None) -> DataFrame:
    """Delivered orders whose pairs are all valid and that have a delivery time."""
    pairs = pairs if pairs is not None else explore.delivered_pairs(m)
    geo = marts.order_geography(pairs).where("has_complete_geolocation")
    f = (features if features is not None else explore.order_features(m)).select("order_id", "delivery_time_days", "delivery_deviation_days")
    return geo.join(f, "order_id").where(F.col("delivery_time_days").isNotNull())


def analysis_sample_sizes(m: Model) -> DataFrame:
    """Rows and distinct orders of the four samples behind the hypothesis tests."""
    parts = [
        ("delivery_review", delivery_review_sample(m)),
        ("geo_pairs", geo_pairs_sample(m)),
        ("distance_delivery", distance_delivery_sample(m)),
        ("installment_orders", marts.dashboard_installment_orders(m)),
    ]
    out = None
    for name, df in parts:
        r = df.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.countDistinct("order_id").cast("long").alias("orders")).select(
            F.lit(name).alias("sample"), "rows", "orders"
        )
        out = r if out is None else out.unionByName(r)
    return out


def delivery_time_ranks(m: Model) -> DataFrame:
    """Ascending average ranks of delivery time over delivered orders that have one."""
    f = explore.order_features(m).select("order_id", "delivery_time_days").where(
        F.col("delivery_time_days").isNotNull()
    )
    return average_ranks(f, "delivery_time_days").select("order_id", "delivery_time_days", "rank")


def spearman_test(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """n, rho, t and two-sided p (Student t on n-2 degrees) per group of `by`."""
    s = spearman(df, x, y, by)
    t = spearman_t(F.col("rho"), F.col("n"))
    return s.select(*by, "n", "rho", t.alias("t_stat")).withColumn(
        "p_value", t_two_sided_p(F.col("t_stat"), (F.col("n") - 2).cast("double"))
    )


def deviation_score_test(m: Model) -> DataFrame:
    s = spearman_test(delivery_review_sample(m), "delivery_deviation_days", "avg_review_score")
    return s.select(F.col("n").cast("long"), "rho", "t_stat", "p_value")


def cluster_profile(m: Model) -> DataFrame:
    """How valid delivered pairs cluster within orders."""
    per = geo_pairs_sample(m).groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    return per.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("pairs"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_if(F.col("k") > 1).cast("long").alias("multi_seller_orders"),
        F.max("k").cast("long").alias("max_pairs_per_order"),
        F.try_divide(F.sum("k").cast("double"), F.count(F.lit(1)).cast("double")).alias("mean_pairs_per_order"),
    )


def clustered_spearman(df: DataFrame, x: str, y: str, cluster: str, confidence: float = 0.95) -> DataFrame:
    """Spearman rho with a cluster-robust standard error, interval and p-value (t on G-1 degrees).

    Ranks are standardised by their population deviation, so rho is the mean
    of zx*zy (the slope of zy on zx). With s_g the cluster sum of
    zx*(zy - rho*zx): se = sqrt(G/(G-1) * (n-1)/(n-2) * sum(s_g^2)) / n.
    """
    ranked = cut(ranked_pairs(df.withColumn("_g", F.col(cluster)), x, y, keep=["_g"]))
    mom = ranked.agg(
        F.avg("_rx").alias("_mx"),
        F.stddev_pop("_rx").alias("_sx"),
        F.avg("_ry").alias("_my"),
        F.stddev_pop("_ry").alias("_sy"),
    )
    z = ranked.crossJoin(F.broadcast(mom)).select(
        "_g",
        F.try_divide(F.col("_rx") - F.col("_mx"), F.col("_sx")).alias("zx"),
        F.try_divide(F.col("_ry") - F.col("_my"), F.col("_sy")).alias("zy"),
    )
    rho = z.agg(F.avg(F.col("zx") * F.col("zy")).alias("rho"), F.count(F.lit(1)).alias("n"))
    clusters = (
        z.crossJoin(F.broadcast(rho))
        .groupBy("_g")
        .agg(F.sum(F.col("zx") * (F.col("zy") - F.col("rho") * F.col("zx"))).alias("s"))
        .agg(F.sum(F.col("s") * F.col("s")).alias("ss"), F.count(F.lit(1)).alias("clusters"))
    )
    n = F.col("n").cast("double")
    g = F.col("clusters").cast("double")
    se = F.sqrt(F.try_divide(g, g - 1) * F.try_divide(n - 1, n - 2) * F.col("ss")) / n
    row = rho.crossJoin(clusters).select("n", "clusters", "rho", se.alias("se"))
    tcrit = t_critical(confidence, (F.col("clusters") - 1).cast("double"))
    return row.select(
        F.col("n").cast("long"),
        F.col("clusters").cast("long"),
        "rho",
        "se",
        (F.col("rho") - tcrit * F.col("se")).alias("ci_low"),
        (F.col("rho") + tcrit * F.col("se")).alias("ci_high"),
        t_two_sided_p(F.try_divide(F.col("rho"), F.col("se")), (F.col("clusters") - 1).cast("double")).alias("p_value"),
    )


def distance_freight_test(m: Model, pairs: DataFrame | None = None) -> DataFrame:
    return clustered_spearman(geo_pairs_sample(m, pairs), "distance_km", "freight_value", "order_id")


def holm_adjust(df: DataFrame, p: str = "p_value", family: Sequence[str] = (), key: str | None = None, alpha: float = 0.05) -> DataFrame:
    """Holm step-down adjustment within each family; rows with a NULL p are left out (NULL results)."""
    fam = list(family)
    valid = df.where(F.col(p).isNotNull())
    order_cols = [F.col(p)] + ([F.col(key)] if key else [])
    w = Window.partitionBy(*fam).orderBy(*order_cols)
    m = F.count(F.lit(1)).over(Window.partitionBy(*fam))
    i = F.row_number().over(w)
    scaled = valid.withColumn("_m", m).withColumn("_i", i).withColumn(
        "_s", (F.col("_m") - F.col("_i") + 1) * F.col(p)
    )
    running = F.max("_s").over(w.rowsBetween(Window.unboundedPreceding, 0))
    adjusted = scaled.withColumn("p_value_holm", F.least(F.lit(1.0), running)).withColumn(
        "reject_h0_holm", F.col("p_value_holm") <= alpha
    ).drop("_m", "_i", "_s")
    missing = df.where(F.col(p).isNull()).withColumn("p_value_holm", F.lit(None).cast("double")).withColumn(
        "reject_h0_holm", F.lit(None).cast("boolean")
    )
    return adjusted.unionByName(missing)


HYPOTHESES = {
    1: "Later delivery relative to the estimate goes with lower review scores",
    2: "Longer customer-seller distance goes with higher freight per order-seller pair",
    3: "Longer farthest-seller distance goes with longer delivery time",
    4: "More card installments go with higher order product value",
}


def hypothesis_report(m: Model) -> DataFrame:
    """Four rank-correlation tests on delivered orders with Holm-adjusted p-values."""
    pairs = cut(explore.delivered_pairs(m))  # shared by the two distance tests
    features = stored(explore.order_features(m))
    t1 = spearman_test(delivery_review_sample(m, features), "delivery_deviation_days", "avg_review_score")
    t2 = distance_freight_test(m, pairs)
    t3 = spearman_test(distance_delivery_sample(m, pairs, features), "max_seller_distance_km", "delivery_time_days")
    t4 = spearman_test(marts.dashboard_installment_orders(m), "installments", "product_gmv")
    rows = None
    for tid, df in ((1, t1), (2, t2), (3, t3), (4, t4)):
        r = df.select(
            F.lit(tid).cast("int").alias("test_id"),
            F.lit(HYPOTHESES[tid]).alias("hypothesis"),
            F.col("n").cast("long").alias("n"),
            F.col("rho").cast("double").alias("rho"),
            F.col("p_value").cast("double").alias("p_value"),
        )
        rows = r if rows is None else rows.unionByName(r)
    return holm_adjust(rows, key="test_id").orderBy("test_id")


def state_spearman_tests(m: Model, min_n: int = 3) -> DataFrame:
    """The deviation-versus-score test per customer state (n >= 3), Holm-adjusted across states."""
    t = spearman_test(delivery_review_sample(m), "delivery_deviation_days", "avg_review_score", by=["customer_state"])
    t = t.where(F.col("n") >= min_n).select(
        F.col("customer_state").alias("state"), F.col("n").cast("long"), "rho", "p_value"
    )
    return holm_adjust(t, key="state").orderBy("state")
