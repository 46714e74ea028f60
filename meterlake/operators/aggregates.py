"""The five aggregate tables, each defined by its grouping keys and metrics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import exact
from meterlake.functions.columns import lookup
from meterlake.operators import tallies
from meterlake.schema import DAY_NAMES, ROUTE_KEY

# Maps each distance band to its exclusive upper bound in miles.
DISTANCE_BANDS = {"< 1 mile": 1, "1–3 miles": 3, "3–7 miles": 7, "7–15 miles": 15}
LONGEST_BAND = "15+ miles"
SHORTEST_BAND = next(iter(DISTANCE_BANDS))

TOP_ROUTES_LIMIT = 50


def with_distance_band(trips: DataFrame) -> DataFrame:
    """Add ``distance_band``. A distance on a boundary belongs to the higher band."""
    miles = F.col("trip_distance")
    bands = (
        F.when(miles < upper_bound, band)
        for band, upper_bound in DISTANCE_BANDS.items()
    )
    return trips.withColumn("distance_band", F.coalesce(*bands, F.lit(LONGEST_BAND)))


@dataclass(frozen=True)
class AggregateSpec:
    """Definition of an aggregate table. Call it with cleaned trips to compute the table.

    ``figures`` builds the output metrics from the partial aggregates of ``measures``. If ``top`` is
    set, only the top N groups by trip count are kept, with ties broken by ascending grouping keys.
    """

    name: str
    by: tuple[str, ...]
    count_column: str
    measures: tuple[str, ...]
    figures: Callable[[], list[Column]]
    top: int | None = None

    def __call__(self, trips: DataFrame) -> DataFrame:
        return self._report(
            tallies.compute_partials(with_distance_band(trips), self.by, self.measures)
        )

    def from_tallies(self, partials: DataFrame) -> DataFrame:
        """Compute the table by rolling up finer-grained partial aggregates."""
        return self._report(tallies.roll_up(partials, self.by, self.measures))

    def _report(self, partials: DataFrame) -> DataFrame:
        if self.top is not None:
            partials = partials.orderBy(F.desc("trips"), *self.by).limit(self.top)
        return partials.select(
            *self.by, F.col("trips").alias(self.count_column), *self.figures()
        )


def _share_of_trips() -> Column:
    """Return each group's percentage of all trips.

    The unpartitioned window covers only aggregated rows: seven payment labels or five bands at most.
    """
    return exact.percent("trips", F.sum("trips").over(Window.partitionBy()))


daily_revenue = AggregateSpec(
    name="daily_revenue",
    by=("pickup_date",),
    count_column="total_trips",
    measures=(
        "fare_amount",
        "total_amount",
        "tip_amount",
        "trip_distance",
        "trip_duration_minutes",
        "passenger_count",
    ),
    figures=lambda: [
        exact.total("fare_amount").alias("total_fare_revenue"),
        exact.total("total_amount").alias("total_revenue"),
        exact.total("tip_amount").alias("total_tips"),
        exact.mean("fare_amount").alias("avg_fare"),
        exact.mean("trip_distance").alias("avg_distance_miles"),
        exact.mean("trip_duration_minutes").alias("avg_duration_minutes"),
        exact.mean("passenger_count").alias("avg_passengers"),
    ],
)

hourly_patterns = AggregateSpec(
    name="hourly_patterns",
    by=("pickup_hour", "pickup_dow"),
    count_column="total_trips",
    measures=("fare_amount", "trip_distance", "trip_duration_minutes"),
    figures=lambda: [
        exact.mean("fare_amount").alias("avg_fare"),
        exact.mean("trip_distance").alias("avg_distance"),
        exact.mean("trip_duration_minutes").alias("avg_duration"),
        lookup("pickup_dow", DAY_NAMES).alias("day_of_week_label"),
    ],
)

# Here avg_fare is the mean total amount paid, not the mean metered fare.
payment_analysis = AggregateSpec(
    name="payment_analysis",
    by=("payment_type_label",),
    count_column="trip_count",
    measures=("fare_amount", "total_amount", "tip_amount"),
    figures=lambda: [
        exact.total("total_amount").alias("total_revenue"),
        exact.mean("total_amount").alias("avg_fare"),
        exact.mean("tip_amount").alias("avg_tip"),
        exact.percent_of_totals("tip_amount", "fare_amount").alias("tip_rate_pct"),
        _share_of_trips().alias("share_of_trips_pct"),
    ],
)

top_routes = AggregateSpec(
    name="top_routes",
    by=ROUTE_KEY,
    count_column="trip_count",
    measures=("fare_amount", "trip_distance", "tip_amount"),
    figures=lambda: [
        exact.mean("fare_amount").alias("avg_fare"),
        exact.mean("trip_distance").alias("avg_distance"),
        exact.mean("tip_amount").alias("avg_tip"),
    ],
    top=TOP_ROUTES_LIMIT,
)

distance_bands = AggregateSpec(
    name="distance_bands",
    by=("distance_band",),
    count_column="trip_count",
    measures=("fare_amount", "tip_amount", "trip_duration_minutes"),
    figures=lambda: [
        exact.mean("fare_amount").alias("avg_fare"),
        exact.mean("tip_amount").alias("avg_tip"),
        exact.mean("trip_duration_minutes").alias("avg_duration_min"),
        _share_of_trips().alias("share_pct"),
    ],
)

ALL_AGGREGATES = (
    daily_revenue,
    hourly_patterns,
    payment_analysis,
    top_routes,
    distance_bands,
)

# Tables with no top-N limit, which count every trip.
UNTRUNCATED_AGGREGATES = tuple(spec for spec in ALL_AGGREGATES if spec.top is None)


def group_tables_by_scan(
    specs: Sequence[AggregateSpec],
) -> dict[str, list[AggregateSpec]]:
    """Group the aggregate tables that can share a scan of the trips.

    Untruncated tables share one scan. Routes get their own, since combining them with days and
    hours would produce nearly as many groups as trips.
    """
    specs_by_scan = defaultdict(list)
    for spec in specs:
        specs_by_scan["exhaustive" if spec.top is None else spec.name].append(spec)
    return dict(specs_by_scan)


def compute_shared_partials(
    trips: DataFrame, specs: Sequence[AggregateSpec], also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute partial aggregates at a grain fine enough to roll up into each table.

    For the untruncated tables that is at most 840 rows a day (24 hours, 7 labels, 5 bands).
    """
    by = dict.fromkeys(column for spec in specs for column in spec.by)
    measures = dict.fromkeys(measure for spec in specs for measure in spec.measures)
    return tallies.compute_partials(
        with_distance_band(trips), [*by, *also_by], measures
    )
