"""Reporting queries over normalised trips: daily activity, rankings, demand profiles,
lookup coverage and cross-entity reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators.joins import DEFAULT_BROADCAST_LIMIT, prepare_lookup
from tripwise.operators.trips import normalized_enriched_trips
from tripwise.schemas import UNKNOWN

# Number of hash slices per group in the first stage of a top-k ranking.
TOP_K_SLICES = 16


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, slice_key: str, slices: int = TOP_K_SLICES) -> DataFrame:
    """Rows ranked 1..k within each group (``rank`` column), ties broken by ``order``.

    Two stages keep any single task small: each group is first cut into ``slices`` hash
    slices and only every slice's top k survive; the final ranking then sees at most
    ``k * slices`` rows per group.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(slice_key)), F.lit(slices)))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    survivors = sliced.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_slice")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)


def driver_daily_activity(norm: DataFrame) -> DataFrame:
    """Per driver and UTC day of start: trips, minutes, distance, revenue, first and last start."""
    timed = norm.filter(F.col("start_time").isNotNull()).withColumn("day", F.to_date("start_time"))
    return timed.groupBy("driver_id", "day").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("duration_min").alias("busy_minutes"),
        F.sum("distance_km").alias("total_distance"),
        F.sum("price").alias("total_revenue"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def top_drivers_by_revenue(norm: DataFrame, k: int = 10) -> DataFrame:
    """The k drivers with the highest revenue per day (unknown drivers left out)."""
    daily = driver_daily_activity(norm.filter(F.col("driver_id") != F.lit(UNKNOWN)))
    ranked = top_k_per_group(
        daily, ["day"], [F.col("total_revenue").desc(), F.col("driver_id").asc()], k, slice_key="driver_id"
    )
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "driver_id", "total_revenue", "trip_count")


def top_spenders(passenger_totals: DataFrame, k: int = 100) -> DataFrame:
    """Global top k passengers by lifetime revenue (ties to the smaller id).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one merge of at
    most k rows per partition; the rank is numbered over those k rows only.
    """
    order = [F.col("total_revenue").desc(), F.col("passenger_id").asc()]
    top = passenger_totals.filter(F.col("passenger_id") != F.lit(UNKNOWN)).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "passenger_id", "total_revenue", "trip_count", "avg_duration")


def location_hour_profile(norm: DataFrame) -> DataFrame:
    """Trips and mean fare and distance per start zone and UTC hour of day, days pooled."""
    timed = norm.filter(F.col("start_time").isNotNull())
    return timed.groupBy("h3_region", F.hour("start_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("price").alias("avg_price"),
        F.avg("distance_km").alias("avg_distance"),
    )


def unknown_driver_share(trips: DataFrame, drivers: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Daily share of timed trips whose driver id is NULL or absent from the dimension."""
    known = prepare_lookup(
        drivers.filter(F.col("driver_id").isNotNull()).select(F.col("driver_id").alias("_known_id")).distinct(),
        broadcast_limit,
    )
    timed = trips.filter(F.col("start_time").isNotNull()).select("driver_id", F.to_date("start_time").alias("day"))
    flagged = timed.join(known, timed["driver_id"] == known["_known_id"], "left").withColumn(
        "_unmatched", F.col("_known_id").isNull().cast("long")
    )
    agg = flagged.groupBy("day").agg(F.count(F.lit(1)).alias("trips"), F.sum("_unmatched").alias("unmatched_trips"))
    return agg.withColumn("unmatched_share", F.col("unmatched_trips") / F.col("trips"))


def entity_reconciliation(lifetime: DataFrame) -> DataFrame:
    """Per entity type: distinct entities and grand totals, which must agree across types."""
    return lifetime.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_distance").alias("total_distance"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def vehicle_type_restatement(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Trips, distance and revenue per day, current vehicle type and type when the trip started.

    Each recorded type holds until the driver's next record, so a trip matches one record at most.
    """
    recorded = drivers.groupBy("driver_id", "updated_at").agg(F.max("vehicle_type").alias("type_at_start"))
    held = recorded.select(
        F.col("driver_id").alias("recorded_driver"), "type_at_start", F.col("updated_at").alias("since"),
        F.lead("updated_at").over(Window.partitionBy("driver_id").orderBy("updated_at")).alias("until"))
    timed = trips.filter(F.col("start_time").isNotNull()).withColumn("stored_driver", F.col("driver_id"))
    typed = normalized_enriched_trips(timed, drivers, extra=("stored_driver",))
    at_start = (F.col("stored_driver") == F.col("recorded_driver")) & (F.col("start_time") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("start_time") < F.col("until")))
    return typed.join(prepare_lookup(held), at_start, "left").groupBy(
        F.to_date("start_time").alias("day"), F.col("vehicle_type").alias("current_type"),
        F.coalesce("type_at_start", F.lit(UNKNOWN)).alias("type_at_start"),
    ).agg(F.count("*").alias("trip_count"), F.sum("distance_km").alias("total_distance"), F.sum("price").alias("total_revenue"))


def passenger_retention(trips: DataFrame) -> DataFrame:
    """How many of the passengers who first rode in one week ride in each later week.

    Weeks begin on Monday (UTC). Trips without a passenger or a start time are left out."""
    weeks = trips.where("passenger_id IS NOT NULL AND start_time IS NOT NULL").select(
        "passenger_id", F.date_trunc("week", "start_time").cast("date").alias("week")).distinct()
    # A passenger has one row per week here.
    first = F.min("week").over(Window.partitionBy("passenger_id"))
    active = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count("*").alias("active_passengers"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_passengers"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_size", "active_passengers",
        (F.col("active_passengers") / F.col("cohort_size")).alias("active_share"))


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group, as ``median``; the mean of the middle two for an even number.

    Values are first counted in bins one unit wide. Only the bins that hold a middle value are looked at value by
    value, so a group of any size is never sorted as a whole."""
    counts = rows.groupBy(*keys, F.floor(value).alias("_bin"), value).agg(F.count("*").alias("_n"))
    by_bin = Window.partitionBy(*keys).orderBy("_bin")
    bins = counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_in_bin")).withColumn("_upto", F.sum("_in_bin").over(by_bin)).withColumn(
        "_all", F.sum("_in_bin").over(Window.partitionBy(*keys)))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    before = F.col("_upto") - F.col("_in_bin")
    middle = bins.where(((before < low) & (low <= F.col("_upto"))) | ((before < high) & (high <= F.col("_upto"))))
    ranked = counts.join(middle, [*keys, "_bin"]).withColumn(
        "_to", before + F.sum("_n").over(Window.partitionBy(*keys, "_bin").orderBy(value)))
    holds = [F.when((F.col("_to") - F.col("_n") < r) & (r <= F.col("_to")), F.col(value)) for r in (low, high)]
    return ranked.groupBy(*keys).agg(((F.max(holds[0]) + F.max(holds[1])) / 2).alias("median"))


def fare_outliers(trips: DataFrame, limit: float = 5.0) -> DataFrame:
    """Trips whose price is more than ``limit`` spreads from the usual price of their peers.

    ``trips`` has the columns of trips and ``vehicle_type``. Peers share the vehicle type and the distance in whole
    kilometres; the usual price is their median, and the spread the median of the differences from it."""
    endless = [F.lit(float(x)) for x in ("nan", "inf", "-inf")]
    peers = ["vehicle_type", "_km"]
    priced = trips.where(~F.col("price").isin(*endless) & ~F.col("distance_km").isin(*endless)).select(
        "trip_id", "vehicle_type", "price", F.floor("distance_km").alias("_km")).distinct()
    usual = priced.join(exact_medians(priced, peers, "price").withColumnRenamed("median", "usual_price"), peers)
    apart = usual.withColumn("_apart", F.abs(F.col("price") - F.col("usual_price")))
    spreads = exact_medians(apart, peers, "_apart").withColumnRenamed("median", "spread")
    return apart.join(spreads, peers).where(F.col("_apart") > limit * F.col("spread")).select(
        "trip_id", "vehicle_type", "price", "usual_price", "spread")
