"""Spatial analysis of movement: trip distances, the gravity model, tile rollups and tile-to-region matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.geo import enclosing_tile, is_quadkey
from itinera.functions.numeric import ratio
from itinera.operators.flows import by_date, by_week
from itinera.operators.joins import skew_join, with_group_totals
from itinera.operators.places import positions, with_nearest_site, with_trip_length
from itinera.operators.provinces import FLOW_MEASURES, round_measures, sum_by_key
from itinera.operators.regression import least_squares
from itinera.session import materialize
from itinera.sources.datasets import MOVEMENT, TILE_MOVEMENT

ROUTE_KEYS = MOVEMENT.keys


def aggregate_by_distance_band(movement: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate movement between different polygons by date and trip distance band."""
    trips = with_trip_length(
        movement.filter(F.col(ROUTE_KEYS[0]) != F.col(ROUTE_KEYS[1])), regions
    )
    distance = F.col("distance_km")
    band = (
        F.when(distance.isNull(), "unknown")
        .when(distance < 10, "under_10")
        .when(distance < 25, "10_to_25")
        .when(distance < 100, "25_to_100")
        .otherwise("from_100")
    )
    return trips.groupBy(by_date(), band.alias("band")).agg(
        F.count("*").alias("n_rows"),
        *[F.sum(name).alias(name) for name in FLOW_MEASURES],
        F.sum(F.col("n_crisis") * distance).alias("person_km"),
    )


def fit_gravity_model(movement: DataFrame, regions: DataFrame) -> DataFrame:
    """Fit a weekly gravity model of flows, estimating exponents for origin mass, destination mass and distance.

    A route's flow is the mean of its positive ``n_crisis`` values. A polygon's mass is its internal flow.
    """
    routes = materialize(
        movement.filter(F.col("n_crisis") > 0)
        .dropna(subset=list(ROUTE_KEYS))
        .groupBy(by_week(), *ROUTE_KEYS)
        .agg(F.log(F.avg("n_crisis")).alias("log_flow"))
    )
    is_internal = F.col(ROUTE_KEYS[0]) == F.col(ROUTE_KEYS[1])
    masses = routes.filter(is_internal).select("week_start", ROUTE_KEYS[0], "log_flow")
    trips = with_trip_length(routes.filter(~is_internal), regions).filter(
        F.col("distance_km") > 0
    )
    for join_key, mass_col in zip(ROUTE_KEYS, ("origin", "destination")):
        trips = skew_join(
            trips,
            masses.toDF("week_start", join_key, mass_col),
            ["week_start", join_key],
        )
    features = ["origin", "destination", "distance"]
    fits = least_squares(
        trips.withColumn("distance", F.log("distance_km")),
        ["week_start"],
        features,
        "log_flow",
    )
    exponents = [F.col(f"slopes.{name}").alias(f"{name}_power") for name in features]
    return fits.filter("is_unique").select(
        "week_start", F.col("n").alias("n_pairs"), "intercept", *exponents, "r_squared"
    )


def roll_up_tile_flows(tile_movement: DataFrame, zoom: int = 11) -> DataFrame:
    """Compute daily flows and movement probabilities at a coarser zoom, rounding per time slot as for province flows."""
    start_key, end_key = TILE_MOVEMENT.keys
    valid = tile_movement.filter(
        is_quadkey(F.col(start_key)) & is_quadkey(F.col(end_key))
    )
    coarse = valid.withColumns(
        {key: enclosing_tile(F.col(key), zoom) for key in (start_key, end_key)}
    )
    slot_flows = round_measures(
        sum_by_key(coarse, ["date_time", start_key, end_key], FLOW_MEASURES),
        FLOW_MEASURES,
    )
    daily_flows = materialize(
        sum_by_key(slot_flows, [by_date(), start_key, end_key], FLOW_MEASURES)
    )
    with_totals = with_group_totals(
        daily_flows, ["date", start_key], origin_total=F.sum("n_crisis")
    )
    return with_totals.select(
        *daily_flows.columns, ratio("n_crisis", "origin_total").alias("n_crisis_prob")
    )


def find_nearest_regions(
    tiles: DataFrame, regions: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Return each valid tile's nearest polygon within ``radius_km`` and its distance, or nulls if there is none."""
    points = positions(tiles.filter(is_quadkey(F.col("quadkey"))), "quadkey")
    nearest = with_nearest_site(
        points, positions(regions, "polygon_id"), "polygon_id", radius_km
    )
    return nearest.select("quadkey", "polygon_id", "distance_km")
