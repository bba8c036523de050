"""Tests that queries return the same rows, columns and types as their SQL specifications."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import (
    build_edge_case_chargers,
    generate_edge_case_fleet,
    write_tables,
)
from tests.comparison import assert_tables_equal, run_sql_spec
from voltrail.distributed import MAX_GROUP_ROWS_SETTING
from voltrail.plans.catalog import discover_queries, list_specification_names

QUERIES = discover_queries()
QUERIES_WITH_SPECS = sorted(QUERIES.keys() & list_specification_names())

# Queries that are sensitive to snapshot ordering or duplicates. All other queries build on these.
ORDER_SENSITIVE_QUERIES = [
    "audit_status_quality",
    "battery_balance",
    "battery_capacity_estimates",
    "carry_location_fixes",
    "charging_curve",
    "charging_sessions",
    "day_timeline",
    "fleet_charging_load",
    "home_events",
    "hourly_activity",
    "label_snapshots",
    "landing_page",
    "monthly_vehicle_statement",
    "phantom_drain",
    "polling_outages",
    "recalibration_loss",
    "repaired_trips",
    "route_climb",
    "trip_route_map",
    "trip_route_points",
    "trips",
]


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        vehicle_status=generate_edge_case_fleet(seed=1),
        home_chargers=build_edge_case_chargers(),
        electricity_rates=[
            {"location_kind": "road", "price_per_kwh": 0.5},
            {"location_kind": "Home", "price_per_kwh": 9.0},
        ],
    )


def run_selected_queries(request, spark, data_dir):
    """Run each query whose selected test uses the requesting fixture and return futures keyed by query name.

    The plans are small, so they run efficiently in parallel.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def fleet_results(request, spark, small_fleet):
    return run_selected_queries(request, spark, small_fleet)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_tables):
    small_group_session = spark.newSession()
    small_group_session.conf.set(MAX_GROUP_ROWS_SETTING, 60)
    return run_selected_queries(request, small_group_session, awkward_tables)


@pytest.mark.parametrize("name", ORDER_SENSITIVE_QUERIES)
def test_query_matches_sql_spec_on_edge_cases_with_small_group_limit(
    awkward_results, awkward_tables, name
):
    expected = run_sql_spec(awkward_tables, name)
    assert expected.num_rows > 0
    assert_tables_equal(awkward_results[name].result(), expected)
