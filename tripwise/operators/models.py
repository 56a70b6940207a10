"""Models learned from trip history with distributed aggregates only.

The fare model is ordinary least squares of price on distance and duration per vehicle
type, solved in closed form from population (co)variances. Spark computes those with
numerically stable, mergeable moment aggregates, so the fit is one grouped aggregation
whatever the number of trips. The demand forecast is an exponentially weighted daily
average per start zone and hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative tolerance under which the distance/duration design is treated as singular.
SINGULAR_TOLERANCE = 1e-10


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def fare_linear_fit(priced: DataFrame) -> DataFrame:
    """price = intercept + per_km * distance_km + per_min * duration_min, per vehicle type."""
    rows = priced.filter(_finite("price") & _finite("distance_km") & _finite("duration_min"))
    x1, x2, y = "distance_km", "duration_min", "price"
    m = rows.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.avg(y).alias("my"),
        F.var_pop(x1).alias("s11"),
        F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"),
        F.var_pop(y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = (F.col("rows") >= 3) & (det > F.lit(SINGULAR_TOLERANCE) * F.col("s11") * F.col("s22")) & (det > 0)
    per_km = (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det
    per_min = (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det
    fitted = m.filter(unique).select(
        "vehicle_type", "rows", "m1", "m2", "my", "s1y", "s2y", "syy", per_km.alias("per_km"), per_min.alias("per_min")
    )
    intercept = F.col("my") - F.col("per_km") * F.col("m1") - F.col("per_min") * F.col("m2")
    explained = F.col("per_km") * F.col("s1y") + F.col("per_min") * F.col("s2y")
    r2 = F.when(F.col("syy") > 0, explained / F.col("syy"))
    return fitted.select("vehicle_type", "rows", intercept.alias("intercept"), "per_km", "per_min", r2.alias("r2"))


# Half-life, in days, of the weight a past day gets in the demand forecast.
FORECAST_HALF_LIFE_DAYS = 7.0


def demand_forecast(timed: DataFrame, first_day: dt.date | None, last_day: dt.date | None, half_life_days: float = FORECAST_HALF_LIFE_DAYS) -> DataFrame:
    """Forecast of trips per start zone and UTC hour for the day after ``last_day``.

    forecast = sum over days d of w(d) * trips(zone, hour, d) / sum of w(d), with
    w(d) = 0.5 ** ((last_day - d) / half_life) over every day from ``first_day`` to
    ``last_day`` (days without trips count as zero, through the weight sum).
    """
    if first_day is None or last_day is None:
        return timed.limit(0).select(
            F.lit(None).cast("string").alias("h3_region"),
            F.lit(None).cast("date").alias("forecast_day"),
            F.lit(None).cast("int").alias("hour_of_day"),
            F.lit(None).cast("double").alias("forecast_trips"),
            F.lit(None).cast("long").alias("history_days"),
        )
    days = (last_day - first_day).days + 1
    ratio = 0.5 ** (1.0 / half_life_days)
    weight_sum = (1.0 - ratio**days) / (1.0 - ratio)
    age = F.datediff(F.lit(last_day), F.to_date("start_time")).cast("double")
    weighted = timed.select(
        "h3_region",
        F.hour("start_time").alias("hour_of_day"),
        F.pow(F.lit(0.5), age / F.lit(half_life_days)).alias("_w"),
    )
    agg = weighted.groupBy("h3_region", "hour_of_day").agg(F.sum("_w").alias("_weighted"))
    return agg.select(
        "h3_region",
        F.date_add(F.lit(last_day), 1).alias("forecast_day"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        (F.col("_weighted") / F.lit(weight_sum)).alias("forecast_trips"),
        F.lit(days).cast("long").alias("history_days"),
    )
