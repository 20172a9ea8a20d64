"""KPI marts computed from the gold current-state table.

Gold holds at most one row per vessel, so every mart is a small aggregate;
each is one partial/final hash aggregation (map-side combine) and, for the
top-k marts, a bounded TakeOrderedAndProject.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import add_hours, utc_date
from tidewater.operators import top_k, top_k_with_others
from tidewater.plans.staging import DEFAULT_AS_OF

# Flag labels shown in publications (raw value -> display value).
FLAG_ALIASES = {"USA": "United States"}

# Gold columns profiled by the data-quality mart, in report order.
QUALITY_COLUMNS = [
    "speed_over_ground_knots",
    "dimension_length_meters",
    "dimension_width_meters",
    "eta_date",
    "destination_country",
    "latitude",
    "longitude",
]


def kpi_arrival_by_destination(
    gold: DataFrame, as_of: dt.date = DEFAULT_AS_OF, k: int = 5, months: int = 3
) -> DataFrame:
    """Monthly expected arrivals per destination country, top ``k`` named, rest 'Others'."""
    cutoff = F.add_months(F.lit(as_of), -months)
    recent = gold.where(
        F.col("eta_date").isNotNull()
        & F.col("destination_country").isNotNull()
        & (F.col("eta_date") >= cutoff)
    ).select("eta_date", "destination_country", "unique_row_id")
    ranking = recent.groupBy("destination_country").agg(
        F.count_distinct("unique_row_id").alias("__arrivals")
    )
    grouped = top_k_with_others(
        recent, "destination_country", ranking, "__arrivals", k, output="destination_group"
    )
    return grouped.groupBy(
        F.trunc("eta_date", "month").alias("eta_month"), "destination_group"
    ).agg(F.count_distinct("unique_row_id").alias("total_arrivals"))


def kpi_avg_distance_to_destination(gold: DataFrame) -> DataFrame:
    """Mean and maximum distance to the declared port per ETA date and country."""
    return gold.groupBy("eta_date", "destination_country").agg(
        F.avg("distance_to_destination_kilometers").alias("avg_distance_km"),
        F.max("distance_to_destination_kilometers").alias("max_distance_km"),
        F.count_distinct("unique_row_id").alias("vessel_count"),
    )


def kpi_avg_speed_country(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` flag countries with the highest mean current speed."""
    per_flag = (
        gold.where(
            F.col("vessel_flag_country").isNotNull()
            & F.col("speed_over_ground_knots").isNotNull()
        )
        .groupBy("vessel_flag_country")
        .agg(
            F.avg("speed_over_ground_knots").alias("avg_speed_knots"),
            F.count_distinct("unique_row_id").alias("vessel_count"),
        )
    )
    return top_k(
        per_flag,
        [F.col("avg_speed_knots").desc(), F.col("vessel_flag_country").asc()],
        k,
    )


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null count, row count and null share per column, from a single scan.

    One global aggregate computes every count at once; ``stack`` then turns
    the single row into one row per column.  An empty input still gives one
    row per column, with zero counts and a null share.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)],
    )
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(columns))
    long = counts.select(
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)"),
        F.col("__total").alias("total_rows"),
    )
    share = F.try_divide(F.col("null_count") * F.lit(100.0), F.col("total_rows"))
    return long.select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.col("total_rows").cast("long").alias("total_rows"),
        F.round(share, 2).alias("null_percentage"),
    )


def kpi_data_quality_nulls(gold: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null counts and shares for the key gold columns."""
    return null_profile(gold, columns or QUALITY_COLUMNS)


def kpi_fleet_distribution_by_type(gold: DataFrame) -> DataFrame:
    """Distinct current vessels per ship group."""
    return (
        gold.where(F.col("vessel_description").isNotNull())
        .groupBy(F.col("vessel_description").alias("vessel_type"))
        .agg(F.count_distinct("user_id").alias("vessel_count"))
    )


def grid_index(value: str | Column, cell: float) -> Column:
    """Integer index of the nearest grid node (halves to even), as bigint."""
    v = F.col(value) if isinstance(value, str) else value
    return F.rint(v / F.lit(cell)).cast("long")


def kpi_heat_map_coordinate_density(gold: DataFrame, cell: float = 0.1) -> DataFrame:
    """Vessel density on a ``cell``-degree grid of current positions."""
    cells = gold.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        grid_index("longitude", cell).alias("lon_cell"),
        grid_index("latitude", cell).alias("lat_cell"),
    )
    counted = cells.groupBy("lon_cell", "lat_cell").agg(F.count(F.lit(1)).alias("vessel_count"))
    lon = F.col("lon_cell") * F.lit(cell)
    lat = F.col("lat_cell") * F.lit(cell)
    return counted.select(
        F.format_string("POINT(%s %s)", lon.cast("string"), lat.cast("string")).alias("grid_cell"),
        "lon_cell",
        "lat_cell",
        "vessel_count",
        lon.alias("lon_rounded"),
        lat.alias("lat_rounded"),
    )


def _with_performance(gold: DataFrame, as_of: dt.date) -> DataFrame:
    """Gold rows with an ETA, a distance and a positive speed, plus the estimates."""
    moving = gold.where(
        F.col("eta_date").isNotNull()
        & F.col("distance_to_destination_kilometers").isNotNull()
        & (F.col("speed_over_ground_knots") > 0)
    )
    hours = F.col("distance_to_destination_kilometers") / (
        F.col("speed_over_ground_knots") * F.lit(1.852)
    )
    start = F.lit(as_of).cast("timestamp_ntz")
    with_hours = moving.withColumn("estimated_hours_to_destination", hours)
    arrival = add_hours(start, F.col("estimated_hours_to_destination"))
    with_arrival = with_hours.withColumn("estimated_arrival_timestamp", arrival)
    return with_arrival.withColumn(
        "eta_vs_estimated_days_diff",
        F.datediff(F.col("eta_date"), F.to_date("estimated_arrival_timestamp")),
    )


def kpi_performance(gold: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Hours and arrival time to the declared port at current speed vs the ETA.

    The estimate starts at midnight of ``as_of`` (no time zone); a positive
    day difference means the declared ETA is later than the estimate.
    """
    return _with_performance(gold, as_of).select(
        "unique_row_id",
        "destination_country",
        "vessel_description",
        "eta_date",
        "distance_to_destination_kilometers",
        "speed_over_ground_knots",
        "speed_over_ground_kmh",
        "estimated_hours_to_destination",
        "estimated_arrival_timestamp",
        "eta_vs_estimated_days_diff",
    )


def kpi_port_vessel_traffic(gold: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` declared destination ports with the most current vessels."""
    per_port = (
        gold.where(F.col("port_name").isNotNull())
        .groupBy("port_name")
        .agg(F.count(F.lit(1)).alias("vessel_visits"))
    )
    return top_k(per_port, [F.col("vessel_visits").desc(), F.col("port_name").asc()], k)


def kpi_speed_size_corr(gold: DataFrame) -> DataFrame:
    """Speed against hull size per moving vessel (scatter-plot input)."""
    return (
        gold.where(
            (F.col("speed_over_ground_knots") > 0)
            & (F.col("dimension_length_meters") > 0)
            & (F.col("dimension_width_meters") > 0)
        )
        .select(
            "user_id",
            "vessel_description",
            "speed_over_ground_knots",
            "dimension_length_meters",
            "dimension_width_meters",
            (F.col("dimension_length_meters") * F.col("dimension_width_meters")).alias(
                "vessel_area_m2"
            ),
        )
        .distinct()
    )


def kpi_unusual_traffic_area(
    gold: DataFrame, min_vessels: int = 10, max_kmh: float = 5.0
) -> DataFrame:
    """Crowded slow cells per load day: more than ``min_vessels`` vessels under ``max_kmh``."""
    binned = gold.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        utc_date("extracted_at").alias("date"),
        F.round("latitude", 1).alias("lat_bin"),
        F.round("longitude", 1).alias("lon_bin"),
        "user_id",
        "speed_over_ground_kmh",
    )
    per_cell = binned.groupBy("date", "lat_bin", "lon_bin").agg(
        F.count_distinct("user_id").alias("vessel_count"),
        F.avg("speed_over_ground_kmh").alias("avg_speed"),
    )
    return per_cell.where(
        (F.col("vessel_count") > min_vessels) & (F.col("avg_speed") < max_kmh)
    )


def relabel_flags(flag: Column, aliases: dict[str, str] | None = None) -> Column:
    """Replace raw flag values by their display labels."""
    out = flag
    for raw, shown in (aliases or FLAG_ALIASES).items():
        out = F.when(flag == F.lit(raw), F.lit(shown)).otherwise(out)
    return out


def kpi_vessel_flag_country(gold: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Current vessels per flag country, with display labels applied."""
    return gold.groupBy(
        relabel_flags(F.col("vessel_flag_country"), aliases).alias("vessel_flag_country")
    ).agg(F.count(F.lit(1)).alias("vessel_count"))


def kpi_vessel_type_by_destination(gold: DataFrame) -> DataFrame:
    """Distinct current vessels per destination country and ship group."""
    return (
        gold.where(
            F.col("destination_country").isNotNull()
            & F.col("vessel_description").isNotNull()
        )
        .groupBy("destination_country", "vessel_description")
        .agg(F.count_distinct("user_id").alias("vessel_count"))
    )


def kpi_speed_country_day(gold: DataFrame) -> DataFrame:
    """Archived: speed statistics in km/h per load day and flag country."""
    return gold.groupBy(
        utc_date("extracted_at").alias("extracted_date"), "vessel_flag_country"
    ).agg(
        F.avg("speed_over_ground_kmh").alias("avg_speed_kmh"),
        F.max("speed_over_ground_kmh").alias("max_speed_kmh"),
        F.min("speed_over_ground_kmh").alias("min_speed_kmh"),
        F.count_distinct("unique_row_id").alias("vessel_count"),
    )


def kpi_vessel_type_per_country(gold: DataFrame) -> DataFrame:
    """Archived: current vessels per flag country and ship group."""
    return gold.groupBy("vessel_flag_country", "vessel_description").agg(
        F.count_distinct("unique_row_id").alias("vessel_count")
    )


def kpi_daily_arrivals(gold: DataFrame) -> DataFrame:
    """Archived: expected arrivals per ETA date and destination country, no cut-off."""
    return gold.groupBy("eta_date", "destination_country").agg(
        F.count_distinct("unique_row_id").alias("total_arrivals")
    )


def kpi_port_distinct_vessels(gold: DataFrame, k: int = 20) -> DataFrame:
    """Archived: the ``k`` ports with most distinct vessels, the null port included."""
    per_port = gold.groupBy("port_name").agg(F.count_distinct("user_id").alias("vessel_visits"))
    return top_k(
        per_port, [F.col("vessel_visits").desc(), F.col("port_name").asc_nulls_last()], k
    )


def expected_arrivals_by_port(gold: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expected arrivals per destination port and estimated arrival day.

    Computed from the same rows as ``kpi_performance``, carrying the port
    name along instead of joining it back.
    """
    perf = _with_performance(gold.where(F.col("port_name").isNotNull()), as_of)
    return perf.groupBy(
        "port_name", F.to_date("estimated_arrival_timestamp").alias("arrival_date")
    ).agg(
        F.count(F.lit(1)).alias("vessels"),
        F.avg("estimated_hours_to_destination").alias("mean_hours"),
        F.count_if(F.col("eta_vs_estimated_days_diff") > 0).alias("early_vessels"),
    )


# The twelve current marts published from gold, by mart name.
CURRENT_MARTS = {
    "kpi_arrival_by_destination": kpi_arrival_by_destination,
    "kpi_avg_distance_to_destination": kpi_avg_distance_to_destination,
    "kpi_avg_speed_country": kpi_avg_speed_country,
    "kpi_data_quality_nulls": kpi_data_quality_nulls,
    "kpi_fleet_distribution_by_type": kpi_fleet_distribution_by_type,
    "kpi_heat_map_coordinate_density": kpi_heat_map_coordinate_density,
    "kpi_performance": kpi_performance,
    "kpi_port_vessel_traffic": kpi_port_vessel_traffic,
    "kpi_speed_size_corr": kpi_speed_size_corr,
    "kpi_unusual_traffic_area": kpi_unusual_traffic_area,
    "kpi_vessel_flag_country": kpi_vessel_flag_country,
    "kpi_vessel_type_by_destination": kpi_vessel_type_by_destination,
}
