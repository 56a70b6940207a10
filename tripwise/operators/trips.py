"""Trip preparation: normalise, look up the vehicle type, fan out to the four entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.joins import DEFAULT_BROADCAST_LIMIT, prepare_lookup
from tripwise.schemas import ENTITIES, MEASURES, UNKNOWN


def _is_infinite(c: Column) -> Column:
    return F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False))


def zero_fill(c: Column) -> Column:
    """NULL or NaN measure becomes 0; other values (negatives included) pass unchanged."""
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def zone_label(location_id: Column) -> Column:
    """Start zone label: the location id as decimal text, 'unknown' when missing."""
    return F.coalesce(location_id.cast("string"), F.lit(UNKNOWN))


def normalize_trips(trips: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Default missing ids, label the start zone, zero-fill measures, drop infinite measures.

    One row per input row (repeats kept) except rows carrying an infinite measure. ``extra``
    names input columns to carry through unchanged (for example ``arrival_ts``).
    """
    finite = ~(_is_infinite(F.col("duration_min")) | _is_infinite(F.col("distance_km")) | _is_infinite(F.col("price")))
    return trips.filter(finite).select(
        "trip_id",
        F.coalesce("driver_id", F.lit(UNKNOWN)).alias("driver_id"),
        F.coalesce("passenger_id", F.lit(UNKNOWN)).alias("passenger_id"),
        zone_label(F.col("start_location_id")).alias("h3_region"),
        "start_time",
        *[zero_fill(F.col(m)).alias(m) for m in MEASURES],
        *extra,
    )


def driver_dimension(drivers: DataFrame) -> DataFrame:
    """One row per exact driver_id with its current vehicle type.

    The row with the latest ``updated_at`` wins; among rows recorded at the same time the
    greatest non-null type wins (struct ordering puts NULL first). Runs as a partial +
    final hash aggregate, so a driver with very many rows is reduced before the shuffle.
    """
    latest = F.max(F.struct("updated_at", "vehicle_type"))
    return (
        drivers.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(latest["vehicle_type"].alias("vehicle_type"))
    )


def with_vehicle_type(
    trips: DataFrame,
    dimension: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    id_col: str = "driver_id",
) -> DataFrame:
    """Left-join each trip to the unique dimension on the exact driver id.

    A miss, or a NULL current type, gives 'unknown'. ``dimension`` must be unique on
    driver_id (see :func:`driver_dimension`), so the join never multiplies trips.
    """
    lookup = prepare_lookup(
        dimension.select(F.col("driver_id").alias("_dim_driver_id"), F.col("vehicle_type").alias("_dim_vehicle_type")),
        broadcast_limit,
    )
    joined = trips.join(lookup, trips[id_col] == lookup["_dim_driver_id"], "left")
    return joined.withColumn("vehicle_type", F.coalesce(F.col("_dim_vehicle_type"), F.lit(UNKNOWN))).drop(
        "_dim_driver_id", "_dim_vehicle_type"
    )


def enrich_vehicle_type(trips: DataFrame, drivers: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """trip_id, driver_id ('unknown' for NULL) and the driver's current vehicle type."""
    enriched = with_vehicle_type(trips.select("trip_id", "driver_id"), driver_dimension(drivers), broadcast_limit)
    return enriched.select("trip_id", F.coalesce("driver_id", F.lit(UNKNOWN)).alias("driver_id"), "vehicle_type")


def normalized_enriched_trips(
    trips: DataFrame,
    drivers: DataFrame,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    extra: tuple[str, ...] = ("arrival_ts",),
) -> DataFrame:
    """Normalised trips with their vehicle type. The lookup uses the stored driver id, so a
    NULL id (defaulted to 'unknown') never matches a dimension row."""
    base = normalize_trips(trips.withColumn("_raw_driver_id", F.col("driver_id")), extra=(*extra, "_raw_driver_id"))
    return with_vehicle_type(base, driver_dimension(drivers), broadcast_limit, id_col="_raw_driver_id").drop("_raw_driver_id")


def fan_out(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Four tagged rows per input row: (entity_type, entity_id) for driver, passenger,
    vehicle type and start zone, each keeping the ``keep`` columns.

    A single ``inline`` generator inside the same stage; no shuffle.
    """
    tags = F.array(
        *[F.struct(F.lit(e.name).alias("entity_type"), F.col(e.key_field).alias("entity_id")) for e in ENTITIES]
    )
    return records.select(*keep, F.inline(tags)).select("entity_type", "entity_id", *keep)


def entity_fan_out(trips: DataFrame, drivers: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Each normalised, enriched trip as four tagged records."""
    keep = ("trip_id", "start_time", *MEASURES)
    out = fan_out(normalized_enriched_trips(trips, drivers, broadcast_limit), keep)
    return out.select("trip_id", "entity_type", "entity_id", "start_time", *MEASURES)


def route_entity(fanned: DataFrame, entity: str) -> DataFrame:
    """The fanned-out records of one entity type, tag removed (exact match on the name)."""
    return fanned.filter(F.col("entity_type") == F.lit(entity)).drop("entity_type")
