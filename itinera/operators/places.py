"""Names and coordinates of polygons and map tiles, and spatial nearest-neighbour search."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.fields import parse_number, text_or_null
from itinera.functions.geo import cartesian_km, great_circle_km, is_position
from itinera.operators.cleaning import in_country
from itinera.operators.joins import skew_join
from itinera.operators.ranking import first_per_key
from itinera.session import materialize, materialize_with_metrics
from itinera.sources.datasets import COLOCATION, FILE_ORDER, TILE_POPULATION, Dataset

SITES_PER_CELL = 32
# Each grid level divides the cell side by four; at the last level it is under a millionth of the radius.
_MAX_LEVEL = 11
_AXES = ("x", "y", "z")
_ROUNDING_TOLERANCE_KM = 1e-6


def _first_attributes_per_key(
    raw: DataFrame, dataset: Dataset, key: str, order: Sequence[str]
) -> DataFrame:
    filtered = raw.filter(in_country(dataset) & (F.col(key) != ""))
    return first_per_key(
        filtered.select(key, *order, *dataset.attributes), [key], order
    )


def region_places(
    raw: DataFrame, dataset: Dataset = COLOCATION, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Return each polygon's name and coordinates, all taken from its first raw colocation row."""
    return _first_attributes_per_key(raw, dataset, "polygon1_id", order).select(
        F.col("polygon1_id").alias("polygon_id"),
        text_or_null(F.col("polygon1_name")).alias("polygon_name"),
        parse_number(F.col("latitude_1")).alias("latitude"),
        parse_number(F.col("longitude_1")).alias("longitude"),
    )


def tile_places(
    raw: DataFrame,
    dataset: Dataset = TILE_POPULATION,
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Return each tile's coordinates, taken from its first raw population row."""
    return _first_attributes_per_key(raw, dataset, "quadkey", order).select(
        "quadkey",
        parse_number(F.col("lat")).alias("latitude"),
        parse_number(F.col("lon")).alias("longitude"),
    )


def positions(places: DataFrame, key: str) -> DataFrame:
    """Return each place's ``position`` struct, which is null if its coordinates are invalid."""
    latitude, longitude = (
        F.col(name).cast("double") for name in ("latitude", "longitude")
    )
    position = F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return places.select(
        key, F.when(is_position(latitude, longitude), position).alias("position")
    )


def with_trip_length(routes: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``distance_km`` between a route's two polygons; null if either has no position."""
    region_positions = positions(regions, "polygon_id")
    for endpoint in ("start", "end"):
        key = f"{endpoint}_polygon_id"
        routes = skew_join(
            routes, region_positions.toDF(key, f"{endpoint}_position"), [key], "left"
        )
    distance = great_circle_km(F.col("start_position"), F.col("end_position"))
    return routes.withColumn("distance_km", distance).drop(
        "start_position", "end_position"
    )


def _with_cartesian_coords(df: DataFrame, position_col: str) -> DataFrame:
    return df.withColumns(dict(zip(_AXES, cartesian_km(F.col(position_col)))))


def _grid_cell(side_km: float, level: int) -> Column:
    """Return the ID of the cubic grid cell containing a row at ``level``. Level 0 cells have side ``side_km``."""
    return F.xxhash64(*[F.floor(F.col(axis) / side_km * 4**level) for axis in _AXES])


def _summarise_cells(
    sites: DataFrame, side_km: float, level: int
) -> tuple[DataFrame, int]:
    """Return each ``cell`` with its ``parent``, bounding box and a sample site, plus the maximum sites per cell."""
    bound_funcs = {"low": F.min, "high": F.max}
    bounds = [
        agg_func(axis).alias(f"{name}_{axis}")
        for axis in _AXES
        for name, agg_func in bound_funcs.items()
    ]
    cells = sites.groupBy(
        _grid_cell(side_km, level - 1).alias("parent"),
        _grid_cell(side_km, level).alias("cell"),
    )
    cells = cells.agg(
        *bounds,
        F.min(F.struct(*_AXES)).alias("one_site"),
        F.count("*").alias("n_sites"),
    )
    cells, metrics = materialize_with_metrics(cells, n_sites=F.max("n_sites"))
    return cells, metrics["n_sites"] or 0


def _descend(point_cells: DataFrame, cells: DataFrame, radius_km: float) -> DataFrame:
    """Expand each point's cells into their children, pruning those that cannot contain its nearest site."""

    def euclidean_norm(components: list[Column]) -> Column:
        return F.sqrt(reduce(add, [component * component for component in components]))

    def axis_distance_to_box(axis: str) -> Column:
        return F.greatest(
            F.col(f"low_{axis}") - F.col(axis),
            F.col(axis) - F.col(f"high_{axis}"),
            F.lit(0.0),
        )

    lower_bound = euclidean_norm([axis_distance_to_box(axis) for axis in _AXES])
    sample_distance = euclidean_norm(
        [F.col("one_site")[axis] - F.col(axis) for axis in _AXES]
    )
    upper_bound = F.min(sample_distance).over(Window.partitionBy("position"))
    children = (
        point_cells.withColumnRenamed("cell", "parent")
        .join(cells, "parent")
        .filter(lower_bound <= radius_km)
    )
    candidates = children.withColumn("known", upper_bound).filter(
        lower_bound <= F.col("known") + _ROUNDING_TOLERANCE_KM
    )
    return candidates.select(*point_cells.columns)


def find_candidate_pairs(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Return candidate (``position``, ``site``) pairs that include each position's nearest sites within the radius.

    Each point starts in the eight grid cells covering its search radius. The grid is refined until no cell exceeds
    ``sites_per_cell``, pruning cells whose bounding box is farther away than a known site. Only then are points
    joined to sites. Pruning uses chord distance, which gives the same ordering as great-circle distance.
    """
    side_km = 2 * radius_km
    sites = _with_cartesian_coords(sites, "site")
    min_indices = [F.floor(F.col(axis) / side_km - 0.5) for axis in _AXES]
    initial_cells = [
        F.xxhash64(*map(add, min_indices, offset))
        for offset in product((0, 1), repeat=3)
    ]
    point_cells = _with_cartesian_coords(points, "position").withColumn(
        "cell", F.explode(F.array(*initial_cells))
    )
    for level in range(1, _MAX_LEVEL + 1):
        cells, max_site_count = _summarise_cells(sites, side_km, level)
        point_cells = _descend(point_cells, cells, radius_km)
        if max_site_count <= sites_per_cell:
            break
    return point_cells.drop(*_AXES).join(
        sites.withColumn("cell", _grid_cell(side_km, level)).drop(*_AXES), "cell"
    )


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_key: str,
    radius_km: float,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Add each point's nearest site within the radius and its ``distance_km``, or nulls if there is none.

    Both inputs need a ``position`` column; ties go to the smallest site key. Positions are deduplicated
    and compared only with their candidates from :func:`find_candidate_pairs`. The result is exact.
    """
    has_position = F.isnotnull("position")
    distinct_sites = materialize(
        sites.filter(has_position)
        .groupBy(F.col("position").alias("site"))
        .agg(F.min(site_key).alias("site_id"))
    )
    points = materialize(points)
    pairs = find_candidate_pairs(
        points.filter(has_position).select("position").distinct(),
        distinct_sites,
        radius_km,
        sites_per_cell,
    )
    distance = great_circle_km(F.col("position"), F.col("site")).alias("distance_km")
    within_radius = pairs.select("position", distance, "site_id").filter(
        F.col("distance_km") <= radius_km
    )
    nearest = first_per_key(within_radius, ["position"], ["distance_km", "site_id"])
    return skew_join(
        points, nearest.withColumnRenamed("site_id", site_key), ["position"], "left"
    )
