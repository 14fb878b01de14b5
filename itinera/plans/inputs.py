"""Query inputs: lazily evaluated, cleaned and consolidated DataFrames read from a folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.file_names import INDICATORS
from itinera.operators import cleaning, places, provinces
from itinera.operators.joins import with_group_totals
from itinera.operators.ranking import last_per_key
from itinera.plans import ingest, prepare
from itinera.sources.datasets import (
    ARRIVAL_ORDER,
    COLOCATION,
    HEALTH,
    MOVEMENT,
    POPULATION,
    TILE_POPULATION,
    Dataset,
)
from itinera.sources.lookups import LOOKUP_TABLE
from itinera.sources.raw_tables import RawTables
from itinera.sources.warehouse import Warehouse


class RawInputs(RawTables):
    """Computes each input DataFrame from a folder of raw tables."""

    def cleaned(self, dataset: Dataset, carry: Sequence[str] = ()) -> DataFrame:
        """Return a dataset's typed table, passing through the raw columns listed in ``carry``."""
        return cleaning.clean(self.rows(dataset), dataset, carry)

    def health(
        self, indicators: Sequence[str] = INDICATORS, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the allow-listed health series, keyed by the health agency's province names."""
        return cleaning.clean_health(
            self.rows(HEALTH), self.allow_list(), indicators, carry
        )

    def flows(self) -> DataFrame:
        """Return the number of people moving per time slot and province pair."""
        return provinces.consolidate_flows(self.cleaned(MOVEMENT), self.lookup())

    def population(self) -> DataFrame:
        """Return the population per time slot and province."""
        return provinces.consolidate_population(self.cleaned(POPULATION), self.lookup())

    def cases(self) -> DataFrame:
        """Return case counts per province and day."""
        return provinces.consolidate_cases(self.health(["positivi"]), self.lookup())

    def latest(self, dataset: Dataset) -> DataFrame:
        """Return a dataset's typed table, deduplicated to the latest delivered record per key."""
        cleaned_df = self.cleaned(dataset, carry=ARRIVAL_ORDER)
        return last_per_key(
            cleaned_df, ["date_time", *dataset.keys], ARRIVAL_ORDER
        ).drop(*ARRIVAL_ORDER)

    def latest_population(self) -> DataFrame:
        """Return the typed population rows from the latest file for each time slot and polygon name.

        Polygon names are not unique, so one file can contain several valid rows for the same key.
        """
        population_df = self.cleaned(POPULATION, carry=ARRIVAL_ORDER).distinct()
        file_version = F.struct("delivered_at", "file_name")
        with_last_file_df = with_group_totals(
            population_df,
            ["date_time", *POPULATION.keys],
            last_file=F.max(file_version),
        )
        return with_last_file_df.filter(file_version == F.col("last_file")).select(
            *POPULATION.columns
        )

    def latest_cases(self) -> DataFrame:
        """Return case counts per province and day, using only the latest delivered version of each value."""
        latest_df = last_per_key(
            self.health(["positivi"], ARRIVAL_ORDER),
            ["province", "date_time"],
            ARRIVAL_ORDER,
        )
        return provinces.consolidate_cases(latest_df, self.lookup())

    def regions(self) -> DataFrame:
        """Return the name and coordinates of each polygon."""
        return places.region_places(self.rows(COLOCATION))

    def tiles(self) -> DataFrame:
        """Return the coordinates of each map tile."""
        return places.tile_places(self.rows(TILE_POPULATION))


class StoredInputs(Warehouse):
    """Reads the input DataFrames from a warehouse populated by the cleaning and preparation stages."""

    def lookup(self) -> DataFrame:
        return self.read(LOOKUP_TABLE)

    def cleaned(self, dataset: Dataset) -> DataFrame:
        return self.read(dataset.table).select(*dataset.columns)

    def health(self, indicators: Sequence[str] = INDICATORS) -> DataFrame:
        return ingest.union_indicator_tables(
            {
                indicator: self.read(ingest.health_table(indicator))
                for indicator in indicators
            }
        )

    def flows(self) -> DataFrame:
        return self.read(prepare.FLOWS_TABLE)

    def population(self) -> DataFrame:
        return self.read(prepare.POPULATION_TABLE)

    def cases(self) -> DataFrame:
        return self.read(prepare.CASES_TABLE)

    def regions(self) -> DataFrame:
        return self.read(ingest.REGIONS_TABLE)

    def tiles(self) -> DataFrame:
        return self.read(ingest.TILES_TABLE)


def inputs_at(spark: SparkSession, folder: str) -> RawInputs | StoredInputs:
    """Return ``StoredInputs`` if the folder is a warehouse (detected by its lookup table), else ``RawInputs``."""
    stored_inputs = StoredInputs(spark, folder)
    return (
        stored_inputs
        if stored_inputs.exists(LOOKUP_TABLE)
        else RawInputs(spark, folder)
    )
