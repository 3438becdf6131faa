"""Models that impute two values often missing from feeds: route mode and trip duration."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.geo import has_valid_endpoints, trip_distance_km
from milepost.functions.services import in_ranges, service_class
from milepost.functions.text import integer, null_to_empty
from milepost.operators.joins import join_endpoints
from milepost.operators.learning import cross_fit
from milepost.plans.calls import TRIP_KEY, counted_endpoints
from milepost.plans.feeds import deduplicate_by_id
from milepost.plans.stops import resolve_parents
from milepost.plans.transport_trips import (
    is_train,
    filter_long_trips,
    build_timetable_trips,
)
from milepost.settings import TransportSettings
from milepost.sources.gtfs import Timetable

_ROUTE_KEY = ["feed_id", "route_id"]
_NUM_ROUTE_FEATURES = 1 << 14
_NUM_TRIP_FEATURES = 1 << 8

# Average speed in km/h to assume when there is no training data.
_BASELINE_SPEED_KMH = 90.0
# Log-speed residual above which the Huber loss becomes linear.
_HUBER_DELTA = 0.25
_REWEIGHT_ITERATIONS = 2


def _duration_minutes() -> Column:
    minutes = (F.col("arrival_seconds") - F.col("departure_seconds")) / 60
    return F.when(minutes > 0, minutes)


def _aggregate_route_features(timetable: Timetable) -> DataFrame:
    """Compute the mean log of trip length, stop spacing, speed and call count for each route."""
    trips = deduplicate_by_id(timetable.trips, "trip_id", through="route_id").join(
        counted_endpoints(timetable.stop_times), TRIP_KEY
    )
    stop_coords = resolve_parents(timetable.stops).select(
        "feed_id", "stop_id", "lat", "lon"
    )
    km = F.col("km")
    metrics = {
        "length": km,
        "spacing": F.try_divide(km, F.col("calls") - 1),
        "speed": km / _duration_minutes(),
        "calls": F.col("calls"),
    }
    return (
        join_endpoints(trips, stop_coords, ["stop_id"], ["feed_id"])
        .withColumn("km", F.when(has_valid_endpoints(), trip_distance_km()))
        .groupBy(*_ROUTE_KEY)
        .agg(*(F.avg(F.log2(value)).alias(name) for name, value in metrics.items()))
    )


def _classify(examples: DataFrame, routes: DataFrame) -> DataFrame:
    """Score routes with class-balanced logistic regression, or a smoothed prior if there are fewer than two classes."""
    counts = dict(examples.groupBy("is_train").count().collect())
    if len(counts) < 2:
        p_train = F.lit((counts.get(True, 0) + 1) / (sum(counts.values()) + 2))
    else:
        weight = F.when(F.col("is_train"), 1 / counts[True]).otherwise(
            1 / counts[False]
        ) * sum(counts.values())
        weighted = examples.select(
            "features",
            F.col("is_train").cast("double").alias("label"),
            weight.alias("weight"),
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=0.002,
            standardization=False,
            maxIter=15,
            tol=1e-3,
        )
        routes = estimator.fit(weighted).transform(routes)
        p_train = F.get(vector_to_array(F.col("probability")), 1)
    return routes.select(*_ROUTE_KEY, "is_train", p_train.alias("p_train"))


def predict_route_modes(
    timetable: Timetable, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Predict the probability that each route is a train from its name tokens and trip statistics.

    The route type is used only for the ``is_train`` label. Predictions are out-of-fold, grouped by route id.
    """
    route_stats = _aggregate_route_features(timetable)
    short_name = F.regexp_replace(
        F.lower(null_to_empty("route_short_name")), "[0-9]", "0"
    )
    tokens = F.concat(
        F.regexp_extract_all(short_name, F.lit(r"\S+"), 0),
        F.array(F.concat(F.lit("short name "), short_name)),
        F.regexp_extract_all(
            F.upper(null_to_empty("route_long_name")), F.lit(r"\p{L}+"), 0
        ),
        F.array(
            *(
                F.concat_ws(" ", F.lit(name), F.floor(F.col(name) * 2))
                for name in route_stats.columns
                if name not in _ROUTE_KEY
            )
        ),
    )
    routes = (
        deduplicate_by_id(timetable.routes, "route_id", through="route_long_name")
        .join(route_stats, _ROUTE_KEY, "left")
        .select(
            *_ROUTE_KEY,
            in_ranges(integer("route_type"), settings.train_route_types).alias(
                "is_train"
            ),
            tokens.alias("clues"),
        )
    )
    hashed = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_NUM_ROUTE_FEATURES,
        binary=True,
    ).transform(routes)
    scored = cross_fit(hashed.drop("clues"), "route_id", "is_train", _classify)
    return scored.withColumn("predicted_train", F.col("p_train") >= 0.5)


def _fit_speed_regression(examples: DataFrame, trips: DataFrame) -> DataFrame:
    """Predict durations from a Huber regression on log speed, fitted by iteratively reweighted least squares."""
    log_speed = F.lit(math.log(_BASELINE_SPEED_KMH))
    if not examples.isEmpty():
        estimator = LinearRegression(
            labelCol="log_speed",
            weightCol="weight",
            solver="normal",
            regParam=1e-4,
            standardization=False,
        )
        weight = _HUBER_DELTA / F.greatest(
            F.abs(F.col("log_speed") - F.col("prediction")), F.lit(_HUBER_DELTA)
        )
        predictions = examples.withColumn("prediction", log_speed)
        for _ in range(1 + _REWEIGHT_ITERATIONS):
            model = estimator.fit(
                predictions.withColumn("weight", weight).drop("prediction")
            )
            predictions = model.transform(examples)
        trips = model.transform(trips)
        log_speed = F.col("prediction")
    return trips.select(
        *TRIP_KEY,
        "minutes",
        (60 * F.col("distance_km") / F.exp(log_speed)).alias("predicted_minutes"),
    )


def predict_durations(
    timetable: Timetable, settings: TransportSettings = TransportSettings()
) -> DataFrame:
    """Return the scheduled (``minutes``) and predicted duration of each long-distance train trip.

    Features cover distance, call count, class, type and country, but not the scheduled times. Predictions are
    out-of-fold, grouped by trip id. Training uses all labelled trips; a robust loss limits the effect of bad timetables.
    """
    trips = build_timetable_trips(timetable, settings, counted_endpoints)
    speed = 60 * F.col("distance_km") / _duration_minutes()
    features = {
        "log_km": F.log("distance_km"),
        "log_calls": F.log("calls"),
        "type": F.col("train_type").cast("string"),
        "class": service_class("specificite"),
        "is_night": F.col("is_night"),
        "departure_country": F.col("departure_country"),
    }
    examples = filter_long_trips(trips.filter(is_train()), settings).withColumns(
        {**features, "minutes": _duration_minutes(), "log_speed": F.log(speed)}
    )
    hashed = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_TRIP_FEATURES
    ).transform(examples)
    return cross_fit(
        hashed.select(*TRIP_KEY, "distance_km", "minutes", "log_speed", "features"),
        "trip_id",
        "log_speed",
        _fit_speed_regression,
    )
