"""Estimate booked nights for the many snapshots that have no detail file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit, rint

from staymart.functions.keys import OBSERVATION_KEYS, SNAPSHOT_KEYS
from staymart.models.holdout import is_holdout, report_holdout
from staymart.models.linear import LinearModel
from staymart.operators.observations import deduplicate_detail, deduplicate_listings
from staymart.operators.occupancy import ESTIMATE_DAYS
from staymart.sources.scratch import materialize

_INPUT_COLUMNS = ("reviews_ltm", "reviews_per_month", "min_nights", "availability_365")
_TYPICAL_STAY_NIGHTS = 3
_KNOTS = (4, 16, 32, 64, 96, 128, 192, ESTIMATE_DAYS)


def _clamp(value: Column, upper_bound: int) -> Column:
    return least(greatest(value, lit(0.0)), lit(float(upper_bound)))


def _features() -> dict[str, Column]:
    """Use reviews as a proxy for stays, capped at several knots for a piecewise-linear fit."""
    stays = coalesce("reviews_ltm", rint(col("reviews_per_month") * 12))
    nights = stays * greatest("min_nights", lit(_TYPICAL_STAY_NIGHTS))
    return {
        **{f"reviewed_nights_to_{knot}": _clamp(nights, knot) for knot in _KNOTS},
        **{f"reviews_to_{knot}": _clamp(stays, knot) for knot in _KNOTS[:3]},
        "is_blocked": col("availability_365") == 0,
    }


def predict_occupancy(listings: DataFrame, model_location: str) -> DataFrame:
    """Add `predicted_occupancy` to summary rows using a saved model."""
    nights = LinearModel.load(listings.sparkSession, model_location).predict(
        _features()
    )
    return listings.withColumn("predicted_occupancy", _clamp(nights, ESTIMATE_DAYS))


def estimate_occupancy(
    listings: DataFrame, detail: DataFrame, model_location: str
) -> DataFrame:
    """Train on occupancy from the detail feed and predict it for every observation.

    The model is saved with its holdout error and that of a baseline predicting the training mean.
    """
    labels = deduplicate_detail(detail, "occupancy_l365d")
    labelled = deduplicate_listings(listings).join(
        labels, list(OBSERVATION_KEYS), "left"
    )
    dataset = materialize(
        labelled.select(
            *SNAPSHOT_KEYS,
            "listing_id",
            col("occupancy_l365d").alias("known_occupancy"),
            is_holdout().alias("is_holdout"),
            *_INPUT_COLUMNS,
        ),
        "occupancy",
    )
    training = dataset.filter(~col("is_holdout"))
    model = LinearModel.fit(training, _features(), "known_occupancy", "gaussian")
    model.save(dataset.sparkSession, model_location)
    scored = predict_occupancy(dataset, model_location).drop(*_INPUT_COLUMNS)

    actual = col("known_occupancy")
    baseline = training.agg(avg("known_occupancy")).scalar()
    metrics = scored.filter("is_holdout").agg(
        count(actual).alias("holdout_count"),
        avg(F.abs(actual - col("predicted_occupancy"))).alias("model_error"),
        avg(F.abs(actual - baseline)).alias("baseline_error"),
    )
    report_holdout(metrics, model_location)
    return scored
