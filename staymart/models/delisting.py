"""Model the probability that a listing is permanently delisted after a snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lead, try_divide, when

from staymart.functions.keys import SNAPSHOT_KEYS
from staymart.models.holdout import is_holdout, report_holdout
from staymart.models.linear import LinearModel
from staymart.operators.observations import listing_window, deduplicate_listings
from staymart.sources.scratch import materialize


def _features() -> dict[str, Column]:
    """Build boolean features from the current row only, to avoid look-ahead leakage."""
    recent_reviews = col("reviews_ltm")
    return {
        "blocked": col("availability_365") == 0,
        "unpriced": ~col("has_price"),
        "never_reviewed": col("review_count") == 0,
        "no_recent_review": recent_reviews == 0,
        "few_recent_reviews": recent_reviews.between(1, 3),
        "recent_reviews_unknown": recent_reviews.isNull(),
        "long_unreviewed": datediff("snapshot_date", "last_review_date") > 180,
        "long_stays_only": col("min_nights") >= 28,
        "unlicensed": col("license").isNull(),
        "entire_home": col("is_entire_home"),
        "commercial_host": col("is_commercial_host"),
    }


def predict_risk(fact: DataFrame, model_location: str) -> DataFrame:
    """Add `risk` to the output of `build_fact_rows` using a saved model."""
    model = LinearModel.load(fact.sparkSession, model_location)
    return fact.withColumn("risk", model.predict(_features()))


def _area_under_roc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC, counting ties as half.

    Boolean features produce few distinct scores, so an unpartitioned window can rank them.
    """
    label = col("left_for_good")
    counts_by_risk = scored.groupBy("risk").agg(
        count_if(label).cast("double").alias("left"), count_if(~label).alias("stayed")
    )
    negatives_below = F.sum("stayed").over(Window.orderBy("risk")) - col("stayed") / 2
    return counts_by_risk.withColumn("wins", col("left") * negatives_below).agg(
        F.sum("left").cast("long").alias("left_count"),
        F.sum("stayed").alias("stayed_count"),
        try_divide(F.sum("wins"), F.sum("left") * F.sum("stayed")).alias(
            "area_under_roc"
        ),
    )


def delisting_risk(fact: DataFrame, model_location: str) -> DataFrame:
    """Train a classifier for permanent delisting and score every observation.

    Each city's latest snapshot is unlabelled. The model is saved with its holdout AUC.
    """
    features = _features()
    feature_cols = {name: col(name) for name in features}
    latest_dates = materialize(
        fact.groupBy("city").agg(F.max("snapshot_date").alias("newest")), "risk"
    )
    is_last = lead("snapshot_date").over(listing_window()).isNull()
    observations = deduplicate_listings(fact.withColumns(features)).withColumn(
        "is_last", is_last
    )
    label = when(col("snapshot_date") < col("newest"), col("is_last"))
    dataset = materialize(
        observations.join(latest_dates, "city").select(
            *SNAPSHOT_KEYS,
            "listing_id",
            label.alias("left_for_good"),
            is_holdout().alias("is_holdout"),
            *feature_cols,
        ),
        "risk",
    )
    model = LinearModel.fit(
        dataset.filter(~col("is_holdout")), feature_cols, "left_for_good", "binomial"
    )
    model.save(fact.sparkSession, model_location)
    scored = dataset.withColumn("risk", model.predict(feature_cols)).drop(*feature_cols)
    report_holdout(_area_under_roc(scored.filter("is_holdout")), model_location)
    return scored
