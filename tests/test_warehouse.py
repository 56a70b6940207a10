"""The trips warehouse and the waits of drivers, on rows made up for the tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripwise.operators.joins import measured_bytes
from tripwise.operators.timelines import zone_supply_demand
from tripwise.operators.warehouse import TripWarehouse, driver_history, load_warehouse
from tripwise.plans import trip_reports
from tripwise.schemas import TRIPS
from tripwise.session import use_utc
from tripwise.sources.tables import read_table


def at(hour, minute=0, day=4):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def trip(number, start, minutes, to_zone, driver="d"):
    return (number, driver, "p", 1, to_zone, start, minutes, 1.0, 1.0, "card", at(23))


def test_loading_a_day_again_or_completing_it_adds_only_what_is_missing(spark, odd):
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    once = trip_reports.warehouse_load(spark, odd, folder).toPandas()
    assert_same_rows(trip_reports.warehouse_load(spark, odd, folder).toPandas(), once)

    stopped = TripWarehouse(spark, tempfile.mkdtemp(prefix="tripwise-test-"))
    trips, history = read_table(spark, odd, "trips"), stopped.write_history(read_table(spark, odd, "drivers"))
    day = trips.select(F.to_date("arrival_ts")).first()[0]
    stopped.load_day(trips.where("trip_id % 2 = 0"), history, day)
    stopped.load_day(trips, history, day)
    whole = trips.where(F.to_date("arrival_ts") == F.lit(day)).select("trip_id").distinct().count()
    assert stopped.trips().count() == stopped.trips().select("trip_id").distinct().count() == whole


def test_history_begins_a_version_only_where_the_type_changes(spark):
    use_utc(spark)
    rows = [("d", "a", at(1)), ("d", "a", at(2)), ("d", None, at(3)), ("d", None, at(4)), ("d", "a", at(5)), ("d", "b", at(5))]
    found = driver_history(spark.createDataFrame(rows, "driver_id string, vehicle_type string, updated_at timestamp"))
    hours = [(r["vehicle_type"], r["version_from"].hour, r["version_to"] and r["version_to"].hour)
             for r in found.orderBy("version_from").collect()]
    assert hours == [("a", 1, 3), (None, 3, 5), ("b", 5, None)]


def test_drivers_wait_only_when_none_of_their_trips_is_under_way(spark):
    use_utc(spark)
    # Two overlapping trips, the longer one to zone 3; then a pickup eleven minutes later; then nothing.
    rows = [trip(1, at(8), 30.0, 3), trip(2, at(8, 5), 10.0, 2), trip(3, at(8, 41), 4.0, None), trip(4, None, 5.0, 9)]
    found = zone_supply_demand(spark.createDataFrame(rows + rows[:1], TRIPS), max_wait_minutes=10).collect()
    waits = {(r["zone"], r["window_start"].strftime("%H:%M")) for r in found if r["waiting_drivers"]}
    assert waits == {("3", "08:30"), ("3", "08:35"), ("unknown", "08:45"), ("unknown", "08:50")}
    assert sum(r["pickups"] for r in found) == 3
    assert zone_supply_demand(spark.createDataFrame([], TRIPS)).count() == 0


def test_all_days_together_broadcast_no_more_history_than_the_limit(spark, monkeypatch):
    use_utc(spark)
    trips = spark.createDataFrame([(*trip(day, at(8), 5.0, 1)[:-1], at(9, day=day)) for day in (4, 5, 6)], TRIPS)
    drivers = spark.createDataFrame([("d", "a", at(1)), ("e", "b", at(1))], "driver_id string, vehicle_type string, updated_at timestamp")
    size, plans = measured_bytes(driver_history(drivers)), []
    monkeypatch.setattr(TripWarehouse, "load_day", lambda self, trips, history, day: plans.append(
        trips.join(history, "driver_id")._jdf.queryExecution().optimizedPlan().toString()))
    for limit in (2 * size, 3 * size):
        load_warehouse(TripWarehouse(spark, tempfile.mkdtemp(prefix="tripwise-test-")), trips, drivers, limit)
    assert ["strategy=broadcast" in plan for plan in plans] == [False] * 3 + [True] * 3
