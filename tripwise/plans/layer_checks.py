"""Compare the layers that a trip passes on its way to the lifetime totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.messages import POSITION, dispatch_aggregates, distinct_positions, parse_enriched
from tripwise.session import run_dir, use_utc
from tripwise.sources.tables import read_table
from tripwise.streaming.preprocess import enrich_accepted, slim_classified, snapshot_dimension

LAYERS = ("raw", "enriched", "aggregated", "stored")


def layer_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per entity in each layer, and the first layer that differs from the one before."""
    use_utc(spark)
    lookup = snapshot_dimension(spark, read_table(spark, data_dir, "drivers"), os.path.join(run_dir(spark, "layer_trip_audit"), "drivers"))
    accepted = slim_classified(read_table(spark, data_dir, "trip_messages")).filter(F.col("reason").isNull())
    one = F.lit(1).cast("long")
    trips_and_revenue = {
        "raw": (enrich_accepted(distinct_positions(accepted, POSITION), lookup), one, "price"),
        "enriched": (parse_enriched(read_table(spark, data_dir, "enriched_messages")), one, "price"),
        "aggregated": (dispatch_aggregates(read_table(spark, data_dir, "aggregated_messages")), F.col("trip_count"), "total_revenue"),
        "stored": (read_table(spark, data_dir, "metric_totals"), F.col("trip_count"), "total_revenue"),
    }
    rows = None
    for layer, (records, trips, revenue) in trips_and_revenue.items():
        part = records.select("entity_type", "entity_id", F.lit(layer).alias("layer"), trips.cast("long").alias("trips"), F.col(revenue).alias("revenue"))
        rows = part if rows is None else rows.unionByName(part)

    def total(layer: str, column: str, zero: int | float):
        return F.coalesce(F.sum(F.when(F.col("layer") == layer, F.col(column))), F.lit(zero)).alias(f"{layer}_{column}")

    totals = rows.groupBy("entity_type", "entity_id").agg(
        *[c for layer in LAYERS for c in (total(layer, "trips", 0), total(layer, "revenue", 0.0))])
    gaps = [F.when(F.col(f"{b}_trips") != F.col(f"{a}_trips"), F.lit(b)) for a, b in zip(LAYERS, LAYERS[1:])]
    return totals.withColumn("first_gap", F.coalesce(*gaps))
