"""Trips along a driver's day: time under way, idle time and the way to the next pickup.

One fleet account can hold a large share of all trips. Its trips are therefore ordered within
short slots of time, and slots are tied together through a table with one row per driver and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators.trips import zone_label
from tripwise.schemas import WINDOW_SECONDS

MINUTE = 60_000_000
SLOT = WINDOW_SECONDS * 1_000_000
# Keeps start plus duration within 64 bits, however long a trip claims to be.
LONGEST = float(1 << 61)


def _slot(micros: Column) -> Column:
    return F.floor(micros / SLOT)


def timed_trips(trips: DataFrame, *keep: str) -> DataFrame:
    """Each trip once, with ``start`` and ``end`` in microseconds since the epoch.

    Trips without a driver, a start or a finite duration above 0 are left out. Rows that share a
    ``trip_id`` are copies.
    """
    length = F.round(F.least(F.col("duration_min") * MINUTE, F.lit(LONGEST)))
    finite = ~F.isnan("duration_min") & (F.col("duration_min") < float("inf")) & (length > 0)
    return (
        trips.filter(F.col("driver_id").isNotNull() & F.col("start_time").isNotNull() & finite)
        .select("trip_id", "driver_id", "start_time", "duration_min", *keep,
                F.unix_micros("start_time").alias("start"), (F.unix_micros("start_time") + length.cast("long")).alias("end"))
        .distinct()
    )


def _under_way(points: DataFrame, keys: list[str]) -> DataFrame:
    """``points`` with ``level``, the trips under way from then on, and ``until``, the time of the next point if any.

    ``points`` has one row per ``keys`` and time ``at``, its ``slot`` and the ``change`` in the number of trips.
    """
    slots = points.groupBy(*keys, "slot").agg(F.sum("change").alias("slot_change"), F.min("at").alias("first"))
    by_slot = Window.partitionBy(*keys).orderBy("slot")
    slots = slots.select(
        *keys, "slot", F.lead("first").over(by_slot).alias("next_slot_at"),
        (F.sum("slot_change").over(by_slot) - F.col("slot_change")).alias("before"))
    in_slot = Window.partitionBy(*keys, "slot").orderBy("at")
    return (
        points.join(slots, [*keys, "slot"])
        .withColumn("level", F.col("before") + F.sum("change").over(in_slot))
        .withColumn("until", F.coalesce(F.lead("at").over(in_slot), "next_slot_at"))
        .drop("before", "next_slot_at")
    )


def driver_utilisation(trips: DataFrame) -> DataFrame:
    """Per driver and UTC day of the start: busy and idle minutes, and most trips under way at once.

    Every start adds one trip and every end takes one away; the running sum is the number under way.
    """
    day = ["driver_id", "day"]
    begins = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("trips"), F.col("duration_min").alias("minutes"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trips"), F.lit(0.0).alias("minutes"))
    points = (
        timed_trips(trips).select("driver_id", F.to_date("start_time").alias("day"), F.inline(F.array(begins, ends)))
        .groupBy(*day, _slot(F.col("at")).alias("slot"), "at")
        .agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"), F.sum("minutes").alias("minutes"))
    )
    levels = _under_way(points, day).withColumn("until", F.coalesce("until", "at"))
    busy = F.sum(F.when(F.col("level") > 0, F.col("until") - F.col("at")).otherwise(0))
    return levels.groupBy(*day).agg(
        F.sum("trips").alias("trips"), F.sum("minutes").alias("trip_minutes"), (busy / MINUTE).alias("busy_minutes"),
        ((F.max("at") - F.min("at") - busy) / MINUTE).alias("idle_minutes"), F.max("level").alias("peak_trips"))


def exact_medians(values: DataFrame, keys: list[str], value: str, cell: int) -> DataFrame:
    """``keys, n, median`` of a whole-number column, however many rows a key has.

    Rows are counted per ``cell`` of values first; only the cells that hold the middle are ordered.
    """
    counts = values.groupBy(*keys, F.floor(F.col(value) / cell).alias("cell"), value).agg(F.count("*").alias("rows"))
    ordered = Window.partitionBy(*keys).orderBy("cell")
    cells = counts.groupBy(*keys, "cell").agg(F.sum("rows").alias("cell_rows")).select(
        *keys, "cell", F.sum("cell_rows").over(Window.partitionBy(*keys)).alias("n"),
        F.sum("cell_rows").over(ordered).alias("through"), "cell_rows")
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = cells.filter((F.col("through") >= low) & (F.col("through") - F.col("cell_rows") < high))
    rank = F.col("through") - F.col("cell_rows") + F.sum("rows").over(Window.partitionBy(*keys, "cell").orderBy(value))
    ranked = counts.join(middle, [*keys, "cell"]).withColumn("rank", rank)

    def holds(position: Column) -> Column:
        return ((F.col("rank") >= position) & (F.col("rank") - F.col("rows") < position)).cast("int")

    return ranked.groupBy(*keys, "n").agg((F.sum(F.col(value) * (holds(low) + holds(high))) / 2).alias("median"))


def zone_repositioning(trips: DataFrame) -> DataFrame:
    """Per drop-off zone and zone of the driver's next pickup: moves and the median idle minutes.

    A next trip that starts before the drop-off is no move.
    """
    stops = timed_trips(trips, "start_location_id", "end_location_id").withColumn("slot", _slot(F.col("start")))
    pickup = F.struct("start", "trip_id", "start_location_id")
    firsts = stops.groupBy("driver_id", "slot").agg(F.min(pickup).alias("first"))
    firsts = firsts.select("driver_id", "slot", F.lead("first").over(Window.partitionBy("driver_id").orderBy("slot")).alias("next_slot"))
    following = F.lead(pickup).over(Window.partitionBy("driver_id", "slot").orderBy("start", "trip_id"))
    moves = (
        stops.join(firsts, ["driver_id", "slot"]).withColumn("next", F.coalesce(following, "next_slot"))
        .filter(F.col("next.start") >= F.col("end"))
        .select(zone_label(F.col("end_location_id")).alias("from_zone"), zone_label(F.col("next.start_location_id")).alias("to_zone"),
                (F.col("next.start") - F.col("end")).alias("idle"))
    )
    return exact_medians(moves, ["from_zone", "to_zone"], "idle", MINUTE).select(
        "from_zone", "to_zone", F.col("n").alias("moves"), (F.col("median") / MINUTE).alias("median_idle_minutes"))


def driver_waits(trips: DataFrame, max_wait: int) -> DataFrame:
    """Each time a driver is left without a trip: ``zone`` and the wait's ``begin`` and ``end`` in microseconds.

    The driver waits where the trip that ended last went (of several, the one with the greatest id), until the next
    trip starts, but for ``max_wait`` microseconds at most.
    """
    begins = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(None).cast("long").alias("ended"),
                      F.lit(None).cast("int").alias("zone"))
    ends = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.col("trip_id").alias("ended"),
                    F.col("end_location_id").alias("zone"))
    points = (
        timed_trips(trips, "end_location_id").select("driver_id", F.inline(F.array(begins, ends)))
        .groupBy("driver_id", _slot(F.col("at")).alias("slot"), "at")
        .agg(F.sum("change").alias("change"), F.max(F.struct("ended", "zone"))["zone"].alias("zone"))
    )
    longest = F.col("at") + F.lit(max_wait)
    return _under_way(points, ["driver_id"]).where("level = 0").select(
        zone_label(F.col("zone")).alias("zone"), F.col("at").alias("begin"), F.least("until", longest).alias("end"))


def zone_supply_demand(trips: DataFrame, max_wait_minutes: int = 60) -> DataFrame:
    """Per zone and 5-minute window: trips that start in it, and drivers who wait there as it begins.

    Windows in which a zone has neither are left out. Trips without a start time count nowhere; those without a driver
    or a finite duration above 0 are pickups, but keep no driver busy. Rows that share a ``trip_id`` are copies.
    """
    start = F.unix_micros("start_time")
    pickups = trips.where("start_time IS NOT NULL").select("trip_id", "start_location_id", "start_time").distinct().select(
        zone_label(F.col("start_location_id")).alias("zone"), (start - F.pmod(start, F.lit(SLOT))).alias("window"),
        F.lit(1).alias("pickups"), F.lit(0).alias("waiting"))
    # The first window that begins during the wait; a wait covers a few windows at most.
    first = F.col("begin") + F.pmod(-F.col("begin"), F.lit(SLOT))
    waiting = driver_waits(trips, max_wait_minutes * MINUTE).where(first < F.col("end")).select(
        "zone", F.explode(F.sequence(first, F.col("end") - 1, F.lit(SLOT))).alias("window"),
        F.lit(0).alias("pickups"), F.lit(1).alias("waiting"))
    return pickups.unionByName(waiting).groupBy("zone", "window").agg(
        F.sum("pickups").alias("pickups"), F.sum("waiting").alias("waiting_drivers")).select(
        "zone", F.timestamp_micros("window").alias("window_start"), "pickups", "waiting_drivers")
