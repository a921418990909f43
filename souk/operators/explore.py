"""Exploratory statistics over delivered orders, as distributed tables.

Each chart of an exploratory analysis becomes the table behind it:
summaries, tails, trims, histograms, box statistics, extremes, samples and
rank correlations. Features are handled in long form (feature, value) so
one job serves every feature, and percentiles use the exact range-bucketed
algorithm, so nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.numeric import pct
from souk.functions.quantiles import percentiles, spearman
from souk.operators import marts
from souk.operators.blocks import is_delivered, join_customers, order_review_scores
from souk.operators.model import Model

FEATURES = (
    "product_gmv",
    "items_count",
    "freight_value",
    "freight_to_gmv_ratio",
    "delivery_time_days",
    "delivery_deviation_days",
    "avg_review_score",
)
TAIL_FEATURES = FEATURES[:6]
RANK_FEATURES = (
    "product_gmv",
    "items_count",
    "freight_value",
    "delivery_time_days",
    "delivery_deviation_days",
    "avg_review_score",
)
DESCRIBE_QS = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def order_features(m: Model) -> DataFrame:
    """One row per delivered order with state, items, GMV, freight, score and delivery measures."""
    o = m.orders.where(is_delivered())
    items = m.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.sum("price").cast("decimal(20,2)").alias("product_gmv"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight_value"),
    )
    scores = order_review_scores(m.reviews).select("order_id", "avg_review_score")
    seconds = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    deviation = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    return (
        join_customers(m, o, "customer_state", how="left")
        .join(items, "order_id", "left")
        .join(scores, "order_id", "left")
        .select(
            "order_id",
            "customer_state",
            F.coalesce("items_count", F.lit(0)).cast("long").alias("items_count"),
            "product_gmv",
            "freight_value",
            F.when(F.col("product_gmv") != 0, F.try_divide(F.col("freight_value").cast("double"), F.col("product_gmv").cast("double"))).alias(
                "freight_to_gmv_ratio"
            ),
            "avg_review_score",
            (seconds.cast("double") / 86400).alias("delivery_time_days"),
            deviation.cast("int").alias("delivery_deviation_days"),
        )
    )


def to_long(df: DataFrame, features: Sequence[str], keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """(keys..., feature, value) rows for the non-NULL values of each feature."""
    return (
        df.select(
            *keys,
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
            ).alias("x"),
        )
        .select(*keys, "x.feature", "x.value")
        .where(F.col("value").isNotNull())
    )


def _feature_order(col: str, features: Sequence[str]) -> Column:
    return F.array_position(F.array(*[F.lit(f) for f in features]), F.col(col))


def describe(df: DataFrame, features: Sequence[str] = FEATURES, qs: Sequence[float] = DESCRIBE_QS) -> DataFrame:
    """Count, mean, sample deviation, extremes, interpolated percentiles and corrected skewness per feature."""
    long = to_long(df, features, keys=())
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.skewness("value").alias("_g1"),
    )
    names = [f"p{int(round(q * 100))}" for q in qs]
    q = percentiles(long, "value", qs, names, by=["feature"]).drop("n")
    n = F.col("count").cast("double")
    skew = F.when(
        (F.col("count") >= 3) & ~F.isnan("_g1"), F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    )
    return (
        moments.join(q, "feature", "left")
        .select(
            "feature",
            F.col("count").cast("long"),
            "mean",
            F.when(~F.isnan("std"), F.col("std")).alias("std"),
            "min",
            *names,
            "max",
            skew.alias("skew"),
        )
        .orderBy(_feature_order("feature", features))
    )


def tail_counts(df: DataFrame, features: Sequence[str] = TAIL_FEATURES, q: float = 0.99) -> DataFrame:
    """Per feature: the interpolated q quantile and how many values lie strictly above it."""
    long = to_long(df, features, keys=())
    t = percentiles(long, "value", [q], ["threshold"], by=["feature"]).drop("n")
    return (
        long.join(F.broadcast(t), "feature")  # one threshold row per feature
        .groupBy("feature")
        .agg(F.first("threshold").alias("threshold"), F.count_if(F.col("value") > F.col("threshold")).alias("rows_above"))
        .select("feature", "threshold", F.col("rows_above").cast("long"))
        .orderBy(_feature_order("feature", features))
    )


TRIM_UPPER = ("product_gmv", "freight_value", "freight_to_gmv_ratio", "delivery_time_days")
TRIM_BOTH = ("delivery_deviation_days",)


def trim_quantiles(
    df: DataFrame, upper: Sequence[str] = TRIM_UPPER, both: Sequence[str] = TRIM_BOTH, lo: float = 0.01, hi: float = 0.99
) -> DataFrame:
    """Keep rows at most the hi quantile on `upper` features and within [lo, hi] on `both` ones.

    Cut-offs come from the untrimmed input; a NULL feature never removes a row.
    """
    long = to_long(df, list(upper) + list(both), keys=())
    q = percentiles(long, "value", [lo, hi], ["_lo", "_hi"], by=["feature"])
    bounds = q.agg(
        *[F.max(F.when(F.col("feature") == f, F.col("_hi"))).alias(f"_hi_{f}") for f in list(upper) + list(both)],
        *[F.max(F.when(F.col("feature") == f, F.col("_lo"))).alias(f"_lo_{f}") for f in both],
    )
    keep = F.lit(True)
    for f in upper:
        v = F.col(f).cast("double")
        keep = keep & (v.isNull() | F.col(f"_hi_{f}").isNull() | (v <= F.col(f"_hi_{f}")))
    for f in both:
        v = F.col(f).cast("double")
        keep = keep & (v.isNull() | F.col(f"_hi_{f}").isNull() | ((v >= F.col(f"_lo_{f}")) & (v <= F.col(f"_hi_{f}"))))
    return df.crossJoin(F.broadcast(bounds)).where(keep).select(*df.columns)  # bounds is one row


def trimmed_order_features(m: Model) -> DataFrame:
    return trim_quantiles(order_features(m)).select(
        "order_id", "product_gmv", "freight_value", "delivery_time_days", "delivery_deviation_days"
    )


def histogram(df: DataFrame, features: Sequence[str] = TAIL_FEATURES, bins: int = 60) -> DataFrame:
    """Equal-width bins from min to max per feature; the last bin is closed; empty bins count 0."""
    return histogram_of(to_long(df, features, keys=()), features, bins)


def histogram_of(long: DataFrame, features: Sequence[str], bins: int = 60) -> DataFrame:
    """`histogram` over (feature, value) rows."""
    stats = long.groupBy("feature").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / bins
    nbins = F.when(F.col("_max") > F.col("_min"), F.lit(bins)).otherwise(F.lit(1))
    spine = stats.select(
        "feature", "_min", "_max", F.explode(F.sequence(F.lit(1), nbins)).alias("bin")
    ).select(
        "feature",
        "bin",
        (F.col("_min") + (F.col("bin") - 1) * width).alias("bin_low"),
        F.when(F.col("bin") == nbins, F.col("_max")).otherwise(F.col("_min") + F.col("bin") * width).alias("bin_high"),
    )
    # Amounts, counts and days are decimals, and durations whole seconds, so their bins follow exactly.
    exact = lambda c: F.when(F.col("feature") == "delivery_time_days", F.round(F.col(c) * 86400)).otherwise(F.col(c)).cast("decimal(24,6)")
    whole = F.call_function("div", (exact("value") - exact("_min")) * bins, exact("_max") - exact("_min")) + 1
    # a ratio is a double itself; its division can miss an edge by one rounding, so it is compared with the edges
    near = F.floor((F.col("value") - F.col("_min")) / width) + 1
    close = (
        F.when(F.col("value") < F.col("_min") + (near - 1) * width, near - 1)
        .when(F.col("value") >= F.col("_min") + near * width, near + 1)
        .otherwise(near)
    )
    raw_bin = F.when(F.col("feature") == "freight_to_gmv_ratio", close).otherwise(whole)
    binned = (
        long.join(F.broadcast(stats), "feature")  # one stats row per feature
        .select(
            "feature",
            F.when(F.col("_max") > F.col("_min"), F.least(F.lit(bins).cast("long"), raw_bin)).otherwise(F.lit(1)).cast("int").alias("bin"),
        )
        .groupBy("feature", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        spine.join(binned, ["feature", "bin"], "left")
        .select("feature", F.col("bin").cast("int"), "bin_low", "bin_high", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
        .orderBy(_feature_order("feature", features), "bin")
    )


def trimmed_histogram(df: DataFrame, upper: Sequence[str] = TRIM_UPPER, both: Sequence[str] = TRIM_BOTH) -> DataFrame:
    """`histogram` of each feature without its own extreme values.

    Values above the 0.99 quantile go, on `both` features also those below the 0.01 quantile.
    """
    features = [*upper, *both]
    long = to_long(df, features, keys=())
    q = percentiles(long, "value", [0.01, 0.99], ["_lo", "_hi"], by=["feature"]).drop("n")
    low = ~F.col("feature").isin(*both) | (F.col("value") >= F.col("_lo"))
    kept = long.join(F.broadcast(q), "feature").where((F.col("value") <= F.col("_hi")) & low)  # one row per feature
    return histogram_of(kept.select("feature", "value"), features)


BOX_FEATURES = ("delivery_time_days", "delivery_deviation_days")


def box_stats(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per feature and group.

    Meant for groups of a few kinds, such as scores: one row for each is broadcast.
    """
    by = list(by)
    long = to_long(df, features, keys=by)
    keys = ["feature", *by]
    q = percentiles(long, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=keys).drop("n")
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    inside = (F.col("value") >= lo_f) & (F.col("value") <= hi_f)
    agg = (
        long.join(F.broadcast(q), keys)
        .groupBy(*keys)
        .agg(
            F.first("q1").alias("q1"),
            F.first("median").alias("median"),
            F.first("q3").alias("q3"),
            F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
            F.count_if(~inside).cast("long").alias("outliers"),
        )
    )
    return agg


def box_stats_by_score(m: Model) -> DataFrame:
    """Box statistics of delivery time and deviation per whole review score (complete rows only)."""
    f = order_features(m).where(
        F.col("avg_review_score").isNotNull()
        & (F.col("avg_review_score") == F.floor("avg_review_score"))
        & F.col("avg_review_score").between(1, 5)
        & F.col("delivery_time_days").isNotNull()
        & F.col("delivery_deviation_days").isNotNull()
    ).withColumn("score", F.col("avg_review_score").cast("int"))
    return (
        box_stats(f, BOX_FEATURES, by=["score"])
        .select("feature", F.col("score").cast("int"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
        .orderBy(_feature_order("feature", BOX_FEATURES), "score")
    )


def order_value_box_stats(m: Model) -> DataFrame:
    """Box statistics of delivered order value, over all orders and by number of card installments.

    Values are taken in cents, so quartiles and whisker limits are exact.
    """
    cents = lambda: (F.col("product_gmv") * 100).cast("double").alias("cents")
    delivered = order_features(m).where("items_count > 0").select(F.lit("all").alias("order_group"), cents())
    cards = marts.dashboard_installment_orders(m).select(F.col("installments").cast("string").alias("order_group"), cents())
    values = delivered.unionByName(cards)
    counts = values.groupBy("order_group").agg(F.count(F.lit(1)).alias("orders"))
    measures = ["q1", "median", "q3", "lower_whisker", "upper_whisker"]
    return counts.join(box_stats(values, ["cents"], by=["order_group"]), "order_group", "left").select(
        "order_group", "orders", *[(F.col(c) / 100).alias(c) for c in measures], F.coalesce("outliers", F.lit(0)).alias("outliers")
    )


def extremes(df: DataFrame, features: Sequence[str] = TAIL_FEATURES, n: int = 10, key: str = "order_id") -> DataFrame:
    """The n rows with the largest value per feature (ties by key ascending), ranked 1..n."""
    long = to_long(df, features, keys=[key])
    w = Window.partitionBy("feature").orderBy(F.col("value").desc(), F.col(key))
    # a rank filter over a window lets Spark keep only the top n per task before the shuffle
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("feature", F.col("rank").cast("int"), key, "value")
        .orderBy(_feature_order("feature", features), "rank")
    )


def largest_orders(m: Model) -> DataFrame:
    return extremes(order_features(m))


def comment_rate_by_score(m: Model) -> DataFrame:
    """At review grain, delivered orders: reviews, reviews with a comment and their share per score."""
    r = m.reviews.join(m.orders.where(is_delivered()).select("order_id"), "order_id", "left_semi")
    g = r.where(F.col("review_score").isNotNull()).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews_count"),
        F.count_if(F.btrim(F.col("review_comment_message"), F.lit(" ")) != "").alias("comments_count"),
    )
    return g.select(
        F.col("review_score").cast("int"),
        F.col("reviews_count").cast("long"),
        F.col("comments_count").cast("long"),
        pct("comments_count", "reviews_count").alias("comment_rate"),
    ).orderBy("review_score")


def scatter_sample(df: DataFrame, key: str = "order_id", n: int = 5000, seed: int = 42) -> DataFrame:
    """A repeatable sample: the n rows with the smallest md5(seed ':' key), ties by key (all when fewer)."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def scatter_sample_orders(m: Model, n: int = 5000, seed: int = 42) -> DataFrame:
    s = scatter_sample(order_features(m), n=n, seed=seed)
    return s.select(
        "order_id",
        "product_gmv",
        "freight_value",
        F.log1p(F.col("product_gmv").cast("double")).alias("log_product_gmv"),
        F.log1p(F.col("freight_value").cast("double")).alias("log_freight_value"),
    )


def spearman_matrix(df: DataFrame, features: Sequence[str] = RANK_FEATURES) -> DataFrame:
    """Spearman rho for every unordered feature pair (x before y in list order), pairwise complete."""
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1 :]]
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("x"),
                        F.lit(b).alias("y"),
                        F.col(a).cast("double").alias("xv"),
                        F.col(b).cast("double").alias("yv"),
                    )
                    for a, b in pairs
                ]
            )
        ).alias("p")
    ).select("p.*")
    order = F.array_position(F.array(*[F.lit(f"{a}|{b}") for a, b in pairs]), F.concat_ws("|", "x", "y"))
    return (
        spearman(long, "xv", "yv", by=["x", "y"])
        .select("x", "y", F.col("n").cast("long"), "rho")
        .orderBy(order)
    )


def delivered_pairs(m: Model) -> DataFrame:
    """Delivered (order, seller) pairs with validity and distance (as in the seller mart)."""
    return marts.order_seller_pairs(m, m.orders.where(is_delivered()))


def geo_sample_coverage(m: Model) -> DataFrame:
    """Delivered pairs and orders that keep valid geography for analysis."""
    pairs = delivered_pairs(m)
    orders = marts.order_geography(pairs)
    p = pairs.agg(F.count(F.lit(1)).alias("total"), F.count_if("has_valid_geolocation").alias("valid")).select(
        F.lit("pairs").alias("level"), "total", "valid"
    )
    o = orders.agg(F.count(F.lit(1)).alias("total"), F.count_if("has_complete_geolocation").alias("valid")).select(
        F.lit("orders").alias("level"), "total", "valid"
    )
    return p.unionByName(o).select(
        "level",
        F.col("total").cast("long"),
        F.col("valid").cast("long"),
        (F.col("total") - F.col("valid")).cast("long").alias("excluded"),
        pct("valid", "total").alias("coverage_pct"),
    )


def distance_samples(m: Model) -> DataFrame:
    """(y, distance, y value, order_id) rows for the three distance correlations."""
    pairs = delivered_pairs(m).where("has_valid_geolocation")
    pair_rows = pairs.select(
        F.lit("freight_value").alias("y"), "order_id", F.col("distance_km").alias("distance"), F.col("freight_value").cast("double").alias("yv")
    )
    geo = marts.order_geography(delivered_pairs(m)).where("has_complete_geolocation")
    feats = order_features(m).select("order_id", "delivery_time_days", "delivery_deviation_days")
    o = geo.join(feats, "order_id")
    order_rows = o.select(
        "order_id",
        F.col("max_seller_distance_km").alias("distance"),
        F.explode(
            F.array(
                F.struct(F.lit("delivery_time_days").alias("y"), F.col("delivery_time_days").cast("double").alias("yv")),
                F.struct(F.lit("delivery_deviation_days").alias("y"), F.col("delivery_deviation_days").cast("double").alias("yv")),
            )
        ).alias("s"),
    ).select(F.col("s.y").alias("y"), "order_id", "distance", F.col("s.yv").alias("yv"))
    return pair_rows.unionByName(order_rows)


def correlation_sensitivity(m: Model, q: float = 0.99) -> DataFrame:
    """Spearman of distance with freight, delivery time and deviation: all data and without the top 1% distances."""
    s = distance_samples(m).where(F.col("distance").isNotNull())  # the cut-off is taken over the whole sample
    cut = percentiles(s, "distance", [q], ["_cut"], by=["y"]).drop("n")
    both = s.select("*", F.lit("all_data").alias("variant")).unionByName(
        s.join(F.broadcast(cut), "y").where(F.col("distance") <= F.col("_cut")).drop("_cut").withColumn(
            "variant", F.lit("without_top_1pct_distance")
        )
    )
    ys = ("freight_value", "delivery_time_days", "delivery_deviation_days")
    return (
        spearman(both, "distance", "yv", by=["y", "variant"])
        .select("y", "variant", F.col("n").cast("long"), "rho")
        .orderBy(F.array_position(F.array(*[F.lit(y) for y in ys]), F.col("y")), "variant")
    )


def installment_value_summary(m: Model) -> DataFrame:
    """Orders and median product GMV per installment count among single-payment card orders."""
    inst = marts.dashboard_installment_orders(m)
    counts = inst.groupBy("installments").agg(F.count(F.lit(1)).alias("orders"))
    med = percentiles(inst, "product_gmv", [0.5], ["median_product_gmv"], by=["installments"]).drop("n")
    return (
        counts.join(med, "installments", "left")
        .select(F.col("installments").cast("int"), F.col("orders").cast("long"), "median_product_gmv")
        .orderBy("installments")
    )
