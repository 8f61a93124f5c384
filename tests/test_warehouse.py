"""Stored tables outlive failures, catalogs and other warehouses of a session."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.operators.taps import service_day_span
from tapcube.plans import jobs
from tapcube.plans.locations import new_run_dir
from tapcube.sources.inputs import load_inputs
from tapcube.sources.warehouse import Warehouse
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def inputs(spark):
    return load_inputs(spark, data_dir("sf0.001"))


def _days(warehouse):
    return {r[0] for r in warehouse.read_days(schemas.UNIFIED_TABLE).select(schemas.DAY_COLUMN).distinct().collect()}


def test_new_catalog_adds_a_day_and_keeps_the_others(spark, inputs):
    root, days = new_run_dir(spark, "attach"), service_day_span(inputs)[:3]
    jobs.rebuild_days(Warehouse(spark, root, "first_"), inputs, days[:2])
    later = Warehouse(spark, root, "second_")  # knows nothing but the folder, as a new process would
    jobs.rebuild_days(later, inputs, days[2:])
    assert _days(later) == set(days)
    later.replace_days(later.read_days(schemas.UNIFIED_TABLE).limit(0), schemas.UNIFIED_TABLE, days[:1])
    third = Warehouse(spark, root, "third_")
    third.init()
    assert _days(third) == set(days[1:])


def test_two_roots_in_one_session_stay_apart(spark, inputs):
    days = service_day_span(inputs)[:2]
    one, two = (Warehouse(spark, new_run_dir(spark, "apart")) for _ in range(2))
    jobs.rebuild_days(one, inputs, days[:1])
    jobs.rebuild_days(two, inputs, days[1:])
    assert (_days(one), _days(two)) == ({days[0]}, {days[1]})


def test_failed_writes_leave_old_rows(spark, inputs):
    warehouse, day = Warehouse(spark, new_run_dir(spark, "failed"), "failed_"), service_day_span(inputs)[0]
    warehouse.replace_table(inputs.routes, schemas.ROUTES_TABLE)
    jobs.rebuild_days(warehouse, inputs, [day])
    routes, taps = warehouse.read_table(schemas.ROUTES_TABLE), warehouse.read_days(schemas.UNIFIED_TABLE)
    before = rows_of_spark(routes), rows_of_spark(taps)
    fails = F.raise_error(F.lit("stopped by the test")).cast("string").isNull()
    with pytest.raises(PySparkException):
        warehouse.replace_table(inputs.routes.where(fails), schemas.ROUTES_TABLE)
    with pytest.raises(PySparkException):
        warehouse.replace_days(taps.where(fails), schemas.UNIFIED_TABLE, [day], [day])
    again = Warehouse(spark, warehouse.root, "again_")
    again.init()
    for stored in (warehouse, again):
        assert (rows_of_spark(stored.read_table(schemas.ROUTES_TABLE)), rows_of_spark(stored.read_days(schemas.UNIFIED_TABLE))) == before
