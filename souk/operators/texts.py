"""Place names and review texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.unicode import normalized
from souk.operators.model import Model

#: A letter with the letters and combining marks that follow.
WORD = r"\p{L}[\p{L}\p{M}]*"


def clean_city(name: Column) -> Column:
    """A city's name up to a slash, in lower case, without accents and with single spaces."""
    plain = F.regexp_replace(normalized(F.lower(F.substring_index(name, "/", 1)), "NFD"), r"\p{Mn}+", "")
    return F.regexp_replace(F.regexp_replace(plain, r"(?U)\s+", " "), "^ | $", "")


def place_standardization(m: Model) -> DataFrame:
    """One clean city and state for every customer and seller: those of the ZIP, else the declared ones.

    Names are cleaned once for each spelling.
    """
    places = m.customers.select(
        F.lit("customer").alias("party"), F.col("customer_id").alias("party_id"),
        F.col("customer_zip_code_prefix").alias("zip"), F.col("customer_city").alias("city"), F.col("customer_state").alias("state"),
    ).unionByName(m.sellers.select(
        F.lit("seller").alias("party"), F.col("seller_id").alias("party_id"),
        F.col("seller_zip_code_prefix").alias("zip"), F.col("seller_city").alias("city"), F.col("seller_state").alias("state"),
    ))
    found = m.geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.col("geolocation_city").alias("_zip_city"), F.col("geolocation_state").alias("zip_state")
    ).where("_zip_city is not null and zip_state is not null")
    found = found.select("zip", "zip_state", clean_city(F.col("_zip_city")).alias("zip_city"))
    spellings = places.select("city").distinct().select("city", clean_city(F.col("city")).alias("declared"))
    by_zip = F.col("zip_city").isNotNull()
    standard = places.join(spellings, "city", "left").join(found, "zip", "left").select(
        "party", "party_id", "declared", "state",
        F.when(by_zip, F.col("zip_city")).otherwise(F.col("declared")).alias("standard_city"),
        F.when(by_zip, F.col("zip_state")).otherwise(F.col("state")).alias("standard_state"),
        F.when(by_zip, "zip").otherwise("declared").alias("place_source"),
    )
    agrees = F.col("declared").eqNullSafe(F.col("standard_city")) & F.col("state").eqNullSafe(F.col("standard_state"))
    return standard.select("party", "party_id", "standard_city", "standard_state", "place_source", agrees.alias("agrees"))


def review_terms(m: Model) -> DataFrame:
    """Every word of the review messages: reviews that use it by score, and how much likelier they are negative."""
    words = F.array_distinct(F.regexp_extract_all(normalized(F.lower("review_comment_message"), "NFC"), F.lit(WORD), F.lit(0)))
    worded = m.reviews.select("review_score", words.alias("words")).where(F.size("words") > 0)
    counts = [
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("review_score") <= 2).alias("negative_reviews"),
        F.count_if(F.col("review_score") >= 4).alias("positive_reviews"),
    ]
    overall = worded.agg(F.try_divide(F.count_if(F.col("review_score") <= 2), F.count(F.lit(1))).alias("_share"))
    terms = worded.select("review_score", F.explode("words").alias("word")).groupBy("word").agg(*counts)
    lift = F.try_divide(F.col("negative_reviews") / F.col("reviews"), F.col("_share"))
    return terms.crossJoin(F.broadcast(overall)).select("word", "reviews", "negative_reviews", "positive_reviews", lift.alias("negative_lift"))
