"""Consolidation of provider-specific regions into a common set of provinces.

Measures are summed first and rounded once, half to even. All downstream totals sum these rounded
values, so the tables reconcile exactly.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.numeric import rounded
from itinera.sources.datasets import POPULATION

FLOW_KEYS = ("date_time", "start_id", "end_id")
FLOW_MEASURES = ("n_crisis", "n_baseline")
POPULATION_KEYS = ("date_time", "province_id")


class AliasKind(NamedTuple):
    """A type of identifier that a provider uses for provinces."""

    name: str
    column: str
    table: str

    def pieces(self) -> Column:
        """Split the pipe-delimited lookup column into aliases, without trimming or dropping empty ones."""
        return F.split(self.column, r"\|")


POLYGON_IDS = AliasKind("id", "fb_province_id", "fbid2id")
POLYGON_NAMES = AliasKind("name", "fb_province_name", "fbname2id")
HEALTH_NAMES = AliasKind("health", "iss_province_name", "issname2id")
ALIAS_KINDS = (POLYGON_IDS, POLYGON_NAMES, HEALTH_NAMES)


def alias_table(lookup: DataFrame, kind: AliasKind) -> DataFrame:
    """Explode the lookup into one (alias, ``province_id``) row per alias occurrence; nulls produce no rows."""
    return lookup.select(F.explode(kind.pieces()).alias(kind.column), "province_id")


def map_to_provinces(
    df: DataFrame, lookup: DataFrame, kind: AliasKind, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Replace each alias column with the province ID column named in ``column_mapping``.

    A row is duplicated for each occurrence of its alias, and unmatched rows are dropped. The lookup
    grows with the area covered, so there is no broadcast hint: Spark broadcasts it when it is below the
    session's threshold, and otherwise shuffles and splits skewed partitions.
    """
    aliases = alias_table(lookup, kind)
    for alias_col, province_col in column_mapping.items():
        df = df.join(aliases.toDF(alias_col, province_col), alias_col).drop(alias_col)
    return df


def sum_by_key(
    df: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure by key, keeping its column name. The sum is null if all its values are null."""
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def round_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Round the measure columns to whole numbers."""
    return df.withColumns({name: rounded(name) for name in measures})


def movement_by_province(movement: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace the polygon IDs in movement rows with the province IDs ``start_id`` and ``end_id``."""
    column_mapping = {"start_polygon_id": "start_id", "end_polygon_id": "end_id"}
    return map_to_provinces(movement, lookup, POLYGON_IDS, column_mapping)


def population_by_province(population: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace the polygon name in population rows with ``province_id``."""
    return map_to_provinces(
        population, lookup, POLYGON_NAMES, {"polygon_name": "province_id"}
    )


def health_by_province(series: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace the health agency's province name with ``province_id``."""
    return map_to_provinces(series, lookup, HEALTH_NAMES, {"province": "province_id"})


def consolidate_flows(movement: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sum movement by timestamp and province pair. Flows within a province have equal start and end IDs."""
    totals = sum_by_key(
        movement_by_province(movement, lookup), FLOW_KEYS, FLOW_MEASURES
    )
    return round_measures(totals, FLOW_MEASURES)


def consolidate_population(population: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sum population by timestamp and province. Densities are summed like counts, not averaged."""
    totals = sum_by_key(
        population_by_province(population, lookup), POPULATION_KEYS, POPULATION.measures
    )
    return round_measures(totals, POPULATION.measures)


def consolidate_cases(series: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sum one indicator's ``cases`` by province and day."""
    totals = sum_by_key(
        health_by_province(series, lookup), ["province_id", "date_time"], ["cases"]
    )
    return round_measures(totals, ["cases"])
