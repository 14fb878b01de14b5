"""Population analyses: regular time series per province and spatial aggregates on the tile grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from itinera.functions.geo import (
    enclosing_tile,
    is_quadkey,
    tile_code,
    tile_column,
    tile_quadkey,
    tile_row,
)
from itinera.functions.numeric import positive_or_null, ratio
from itinera.functions.periods import is_slot, slot_number, slot_time
from itinera.operators.flows import by_date
from itinera.operators.joins import with_group_totals
from itinera.operators.provinces import (
    POPULATION_KEYS,
    population_by_province,
    sum_by_key,
)

# Neighbourhood aggregation is partitioned into square blocks of 2**6 tiles per side.
_BLOCK_BITS = 6


def interpolate_population(population: DataFrame) -> DataFrame:
    """Return each province's ``n_crisis`` for every slot from its first report to its last.

    Missing slots are filled by linear interpolation between the adjacent reports.
    """
    reports = population.filter(is_slot("date_time")).select(
        "province_id",
        slot_number("date_time").alias("slot"),
        F.col("n_crisis").cast("double"),
    )
    window = Window.partitionBy("province_id").orderBy("slot")
    intervals = reports.withColumns(
        {
            "length": F.coalesce(F.lead("slot").over(window) - F.col("slot"), F.lit(1)),
            "next": F.coalesce(F.lead("n_crisis").over(window), "n_crisis"),
        }
    )
    step, length = F.col("step"), F.col("length")
    return intervals.withColumn(
        "step", F.explode(F.sequence(F.lit(0), length - 1))
    ).select(
        "province_id",
        slot_time(F.col("slot") + step).alias("date_time"),
        ((F.col("n_crisis") * (length - step) + F.col("next") * step) / length).alias(
            "n_crisis"
        ),
        (step > 0).alias("filled"),
    )


def compute_densities(polygons: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute baseline and observed population density (people per square kilometre) per timestamp and province.

    ``polygons`` is the typed population table. A polygon's area is derived from its count and density,
    so rows in which either is not positive are excluded from that measure.
    """

    def aggregate_density(measure: str) -> Column:
        population = positive_or_null(f"n_{measure}").cast("double")
        area = population / positive_or_null(f"density_{measure}")
        return ratio(F.sum(F.when(area.isNotNull(), population)), F.sum(area)).alias(
            f"density_{measure}"
        )

    return (
        population_by_province(polygons, lookup)
        .groupBy(*POPULATION_KEYS)
        .agg(*map(aggregate_density, ("baseline", "crisis")))
    )


def compute_displacement(polygons: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the change in overnight population relative to the baseline, per date and province.

    The provider's coverage varies from day to day, so observed counts are first normalized to the
    national baseline total. As a result, gains and losses sum to 0 across provinces.
    """
    overnight = polygons.filter(
        (F.hour("date_time") == 0) & is_slot("date_time") & (F.col("n_baseline") > 0)
    )
    totals = sum_by_key(
        population_by_province(overnight, lookup),
        [by_date(), "province_id"],
        ["n_baseline", "n_crisis"],
    )
    with_coverage = with_group_totals(
        totals,
        ["date"],
        coverage=positive_or_null(F.sum("n_crisis") / F.sum("n_baseline")),
    )
    presence = F.col("n_crisis") / F.col("coverage") / F.col("n_baseline")
    return with_coverage.select(
        "date",
        "province_id",
        presence.alias("presence_ratio"),
        ((presence - 1) * F.col("n_baseline")).alias("gained"),
    )


def _tile_totals(tile_population: DataFrame) -> DataFrame:
    valid_tiles = tile_population.filter(is_quadkey(F.col("quadkey")))
    return sum_by_key(valid_tiles, ["date_time", "quadkey"], ["n_crisis", "n_baseline"])


def build_tile_pyramid(
    tile_population: DataFrame, zooms: Sequence[int] = (6, 8, 10, 12)
) -> DataFrame:
    """Roll up population by timestamp and enclosing tile at each of the given zoom levels."""
    levels = _tile_totals(tile_population).withColumn(
        "zoom", F.explode(F.lit(list(zooms)))
    )
    return levels.groupBy(
        "date_time",
        "zoom",
        enclosing_tile(F.col("quadkey"), F.col("zoom")).alias("quadkey"),
    ).agg(
        F.count("*").alias("n_tiles"),
        F.sum("n_crisis").alias("n_crisis"),
        F.sum("n_baseline").alias("n_baseline"),
    )


def _group_by_neighbourhood(tiles: DataFrame) -> GroupedData:
    """Group tiles into each grid cell's 3x3 neighbourhood per timestamp; ``is_centre`` marks the centre tile.

    Tiles are shuffled once, to the blocks that contain or border them. Each tile is only exploded to
    its nine neighbourhood cells after the shuffle.
    """

    def block_index(coordinate: Column) -> Column:
        return F.shiftright(coordinate, _BLOCK_BITS)

    block_cols = {"column": "block_column", "row": "block_row"}
    for axis, block_col in block_cols.items():
        tiles = tiles.withColumn(
            block_col,
            F.explode(
                F.sequence(block_index(F.col(axis) - 1), block_index(F.col(axis) + 1))
            ),
        )
    tiles = tiles.repartition("date_time", *block_cols.values())
    for axis, block_col in block_cols.items():
        tiles = tiles.withColumn(
            f"cell_{axis}", F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
        tiles = tiles.filter(block_index(F.col(f"cell_{axis}")) == F.col(block_col))
    is_centre = (F.col("cell_column") == F.col("column")) & (
        F.col("cell_row") == F.col("row")
    )
    return tiles.withColumn("is_centre", is_centre).groupBy(
        "date_time", *block_cols.values(), "cell_column", "cell_row"
    )


def find_hotspots(tile_population: DataFrame) -> DataFrame:
    """Find the tiles with a higher population than each of their eight neighbours, per timestamp."""
    code = F.col("code")
    n_crisis = F.col("n_crisis")
    is_centre = F.col("is_centre")
    tiles = _tile_totals(tile_population).withColumn(
        "code", tile_code(F.col("quadkey"))
    )
    neighbourhoods = _group_by_neighbourhood(
        tiles.withColumns({"column": tile_column(code), "row": tile_row(code)})
    ).agg(
        F.max(F.when(is_centre, code)).alias("code"),
        F.max(F.when(is_centre, n_crisis)).alias("n_crisis"),
        F.max(F.when(~is_centre, n_crisis).otherwise(0)).alias("to_beat"),
        F.count_if(~is_centre).cast("int").alias("n_neighbours"),
        F.sum(n_crisis).alias("area_crisis"),
    )
    peaks = neighbourhoods.filter(n_crisis > F.col("to_beat"))
    return peaks.select(
        "date_time",
        tile_quadkey(code).alias("quadkey"),
        "n_crisis",
        "n_neighbours",
        "area_crisis",
    )
