"""Test that approximate quantiles and distinct counts stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from meterlake.operators.sketches import PERCENTILES, QUANTILE_COLUMNS
from meterlake.queries.catalog import QUERIES
from tests.support import database, get_reference_rows, values


def nan_last_sort_key(value):
    return (1, 0.0) if value != value else (0, value)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_quantiles_are_observed_values_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    keys_by_group = defaultdict(list)
    for row in get_reference_rows(data_dir, "silver_clean"):
        for column in QUANTILE_COLUMNS:
            keys_by_group[row["source_year"], row["source_month"], column].append(
                nan_last_sort_key(row[column])
            )

    quantiles = QUERIES["approx_trip_quantiles"](spark, data_dir).collect()
    assert len(quantiles) == len(keys_by_group) * len(PERCENTILES)
    for year, month, column, percentile, count, value in quantiles:
        sorted_keys = sorted(keys_by_group[year, month, column])
        estimate_key = nan_last_sort_key(value)
        min_rank = bisect_left(sorted_keys, estimate_key) + 1
        max_rank = bisect_right(sorted_keys, estimate_key)
        tolerance = count / 1000 + 1
        assert count == len(sorted_keys) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_distinct_counts_are_within_three_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = database(data_dir).execute("""
        SELECT coalesce(format('{}-{:02d}', source_year, source_month), 'all'), count(*),
               count(DISTINCT (vendorid, tpep_pickup_datetime)),
               count(DISTINCT (pulocationid, dolocationid))
        FROM raw_trips
        GROUP BY GROUPING SETS ((source_year, source_month), ())
        ORDER BY 1
    """)
    estimates = values(QUERIES["approx_distinct_counts"](spark, data_dir))
    for estimated, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.03)
