"""Impute missing nightly prices for individual listings and entire snapshots.

Log price is modelled as a room type baseline plus city, snapshot and district effects. Every
district and snapshot has its own effect, so the model grows with the number of cities and is
stored as a table. Effects with few rows are shrunk towards 0, and unseen ones default to 0.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    ln,
    when,
)

from staymart.functions.keys import DISTRICT_KEYS, DISTRICT_SNAPSHOT_KEYS, SNAPSHOT_KEYS
from staymart.functions.prices import valid_price
from staymart.models.holdout import is_holdout, report_holdout
from staymart.operators.frames import join_null_safe, union_tagged
from staymart.operators.medians import compute_group_medians
from staymart.operators.observations import deduplicate_listings
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import StoredTable

_CELL_KEYS = (*DISTRICT_SNAPSHOT_KEYS, "room_type")
_LOCAL_TERMS = {"city": ("city",), "snapshot": SNAPSHOT_KEYS, "district": DISTRICT_KEYS}
_TERMS = {"room_type": ("room_type",), **_LOCAL_TERMS}
# Shrinkage strength: the number of zero-residual pseudo-observations added to each effect.
_PRIOR_ROWS = 5
_FALLBACK_PRICE = 100.0
_MIN_PRICE = 0.01


def _fit(training: DataFrame) -> DataFrame:
    """Fit each `term` to the residuals of the previous terms, using per-cell aggregates."""
    cell_totals = training.groupBy(*_CELL_KEYS).agg(
        count("*").alias("rows"), F.sum(ln("known_price")).alias("rest")
    )
    cells = materialize(cell_totals, "prices")
    mean = coalesce(F.sum("rest") / F.sum("rows"), lit(math.log(_FALLBACK_PRICE)))
    effects = {"overall": cells.agg(mean.alias("effect"))}

    residual = col("rest") - col("rows") * col("effect")
    cells = cells.withColumn("effect", effects["overall"].scalar()).withColumn(
        "rest", residual
    )
    effects["room_type"] = cells.groupBy("room_type").agg(
        (F.sum("rest") / (F.sum("rows") + _PRIOR_ROWS)).alias("effect")
    )
    cells = join_null_safe(cells.drop("effect"), effects["room_type"], ["room_type"])
    for term, keys in _LOCAL_TERMS.items():
        window = Window.partitionBy(*keys)
        effect = F.sum("rest").over(window) / (F.sum("rows").over(window) + _PRIOR_ROWS)
        cells = cells.withColumn("rest", residual).withColumn("effect", effect)
        effects[term] = cells.groupBy(*keys).agg(F.max("effect").alias("effect"))
    return union_tagged(effects, "term")


def predict_prices(fact: DataFrame, model_location: str) -> DataFrame:
    """Add `predicted_price` and `filled_price` to `build_fact_rows` output using a saved model.

    Effects are summed per cell first, so the fact rows need only one join.
    """
    model = StoredTable(fact.sparkSession, f"{model_location}/model").read()
    intercept = model.filter(col("term") == "overall").first()["effect"]
    cells = fact.select(*_CELL_KEYS).distinct().withColumn("log_price", lit(intercept))
    for term, keys in _TERMS.items():
        effects = model.filter(col("term") == term).select(*keys, "effect")
        log_price_expr = "log_price + coalesce(effect, 0) as log_price"
        cells = join_null_safe(cells, effects, keys, "left").selectExpr(
            *_CELL_KEYS, log_price_expr
        )
    price = greatest(exp("log_price"), lit(_MIN_PRICE)).alias("predicted_price")
    scored = join_null_safe(
        fact,
        materialize(cells.select(*_CELL_KEYS, price), "prices"),
        _CELL_KEYS,
        "left",
    )
    return scored.withColumn("filled_price", coalesce("price_eur", "predicted_price"))


def _holdout_errors(holdout: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and of a city-median baseline."""
    median_spec = {"median": col("known_price")}
    baseline = coalesce(
        "median", compute_group_medians(training, [], median_spec).scalar()
    )
    city_medians = materialize(
        compute_group_medians(training, ["city"], median_spec), "prices"
    )
    joined = holdout.join(city_medians, "city", "left")
    log_actual = ln("known_price")
    return joined.agg(
        count("*").alias("holdout_count"),
        avg(F.abs(log_actual - ln("predicted_price"))).alias("model_error"),
        avg(F.abs(log_actual - ln(baseline))).alias("baseline_error"),
    )


def impute_prices(fact: DataFrame, model_location: str) -> DataFrame:
    """Train on valid positive prices and predict a price for every observation.

    The model is saved with its holdout error and the baseline's.
    """
    known_price = when(col("price_eur") > 0, valid_price()).alias("known_price")
    output_cols = (
        *SNAPSHOT_KEYS,
        "listing_id",
        "price_eur",
        is_holdout().alias("is_holdout"),
    )
    dataset = materialize(
        deduplicate_listings(fact).select(
            *output_cols, "district", "room_type", known_price
        ),
        "prices",
    )
    has_label = col("known_price").isNotNull()
    training = dataset.filter(has_label & ~col("is_holdout"))
    StoredTable(fact.sparkSession, f"{model_location}/model").replace(_fit(training))

    scored = predict_prices(dataset, model_location)
    holdout = scored.filter(has_label & col("is_holdout"))
    report_holdout(_holdout_errors(holdout, training), model_location)
    return scored.drop("district", "room_type", "known_price")
