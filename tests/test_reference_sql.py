"""Every job that has reference SQL returns the same rows as that SQL, on the regular
tables and on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from tests.compare import assert_same_rows, duck
from tripwise.plans import message_checks, serving_views, trip_metrics, trip_reports
from tripwise.plans.reference_sql import reference_sql
from tripwise.streaming import jobs

MODULES = (trip_metrics, trip_reports, message_checks, serving_views, jobs)
SQL = reference_sql()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    actual = job(name)(spark, sf001).toPandas()
    expected = duck(sf001).execute(SQL[name]).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    actual = job(name)(spark, odd).toPandas()
    expected = duck(odd).execute(SQL[name]).df()
    assert_same_rows(actual, expected)
