"""Test the zone graph algorithms against brute-force implementations."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from meterlake.operators import network
from meterlake.queries.catalog import QUERIES
from meterlake.schema import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEY
from tests.support import create_cleaned_trips_df, get_reference_rows, trip, values


def create_route_trips_df(spark, edges):
    """Create a DataFrame with one cleaned trip per ``(origin, destination, minutes)`` edge."""
    rows = (
        trip(vendorid=i, pulocationid=origin, dolocationid=destination, minutes=minutes)
        for i, (origin, destination, minutes) in enumerate(edges)
    )
    return create_cleaned_trips_df(spark, rows)


def load_trips_with_routes(data_dir):
    rows = get_reference_rows(data_dir, "regular_trips")
    routes = ((tuple(row[column] for column in ROUTE_KEY), row) for row in rows)
    return [(route, row) for route, row in routes if None not in route]


def compute_stationary_distribution(routes, damping=0.85):
    zones = sorted({zone for route in routes for zone in route})
    counts = np.zeros((len(zones), len(zones)))
    for origin, destination in routes:
        counts[zones.index(origin), zones.index(destination)] += 1
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = damping * counts / counts.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(zones)
    return dict(zip(zones, np.linalg.matrix_power(transition_matrix, 1024)[0]))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_pagerank_matches_stationary_distribution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    routes = [route for route, _ in load_trips_with_routes(data_dir)]
    ranks = QUERIES["zone_flow_rank"](spark, data_dir).collect()
    scores = {zone.location_id: zone.score for zone in ranks}
    assert scores == pytest.approx(compute_stationary_distribution(routes), abs=1e-10)
    origins, destinations = zip(*routes)
    for zone in ranks:
        assert zone.departures == origins.count(zone.location_id)
        assert zone.arrivals == destinations.count(zone.location_id)


@pytest.mark.parametrize(
    "routes",
    [
        [
            (1, 2),
            (1, 2),
            (2, 3),
            (3, 1),
            (3, 3),
            (4, 1),
            (2, 2**60 + 1),
            (2**60, 2),
            (1, 5),
        ],
        [(1, 2), (2, 1), (3, 1)],
    ],
    ids=["dead ends", "a shuttle"],
)
def test_pagerank_converges_within_tolerance(spark, routes):
    ranks_df = network.compute_pagerank(
        create_route_trips_df(spark, [(*route, 5) for route in routes]), tolerance=1e-6
    )
    scores = dict(values(ranks_df, "location_id", "score"))
    assert scores == pytest.approx(compute_stationary_distribution(routes), abs=1e-6)


def test_shortest_paths_match_floyd_warshall(spark, awkward_dir):
    durations = defaultdict(list)
    for route, row in load_trips_with_routes(awkward_dir):
        start, end = (
            row[column].replace(microsecond=0) for column in (PICKUP_TIME, DROPOFF_TIME)
        )
        durations[route].append(int((end - start).total_seconds()))
    edge_weights = {
        route: sorted(seconds)[(len(seconds) - 1) // 2]
        for route, seconds in durations.items()
        if len(seconds) >= 3 and route[0] != route[1]
    }
    min_costs = {route: (seconds, 1) for route, seconds in edge_weights.items()}
    for via, start, end in product(
        {zone for route in edge_weights for zone in route}, repeat=3
    ):
        if start != end and (start, via) in min_costs and (via, end) in min_costs:
            candidate_cost = tuple(
                map(sum, zip(min_costs[start, via], min_costs[via, end]))
            )
            min_costs[start, end] = min(
                candidate_cost, min_costs.get((start, end), candidate_cost)
            )

    expected = sorted(
        (*route, *cost, edge_weights.get(route)) for route, cost in min_costs.items()
    )
    assert values(QUERIES["zone_fastest_paths"](spark, awkward_dir)) == expected


def test_shortest_paths_minimize_duration_and_break_ties_by_hop_count(spark):
    chain_edges = [(zone, zone + 1, 1) for zone in range(1, 6)]
    paths_df = network.find_shortest_paths(
        create_route_trips_df(spark, [*chain_edges, (1, 3, 2), (1, 6, 9)]), min_trips=1
    )
    assert [path[1:] for path in values(paths_df) if path[0] == 1] == [
        (2, 60, 1, 60),
        (3, 120, 1, 120),
        (4, 180, 2, None),
        (5, 240, 3, None),
        (6, 300, 4, 540),
    ]


def test_service_area_includes_long_chain_ending_in_cycle(spark):
    chain_edges = [(zone, zone + 1) for zone in range(1, 30)]
    routes = [*chain_edges, (30, 24), (41, 40), (42, 40), (50, 50)]
    areas_df = network.find_service_areas(
        create_route_trips_df(spark, [(*route, 5) for route in routes])
    )
    assert values(areas_df, "area_id", "area_zones") == [(1, 30)] * 30 + [(40, 3)] * 3


@pytest.mark.parametrize("name", ["zone_flow_rank", "zone_fastest_paths"])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
