"""Definitions of the provider datasets: their folders, columns and table schemas."""

from dataclasses import dataclass

COUNTRY = "IT"
MOBILITY_FOLDER = "Mobility Map 2024"

# Lineage columns of a raw row, in the two sort orders used for deduplication.
ARRIVAL_ORDER = ("delivered_at", "file_name", "line_no")
FILE_ORDER = ("file_name", "delivered_at", "line_no")


@dataclass(frozen=True)
class Dataset:
    """Definition of a source dataset. Use ``dataclasses.replace`` to override the folder or country."""

    table: str
    """Name of the typed table."""
    raw_table: str
    """Name of the raw, untyped table."""
    folder: str
    """Source folder, relative to the delivery root."""
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    main_measure: str = "n_crisis"
    """Required measure; rows without it carry no information and are dropped."""
    time_field: str | None = "date_time"
    """Event time column; None if the date comes from the file name."""
    daily: bool = False
    """Whether rows have a date rather than a timestamp."""
    country: str | None = COUNTRY
    """Country to filter on; None if the files have no country column."""
    attributes: tuple[str, ...] = ()
    """Descriptive columns, which are neither validated nor stored in the typed table."""
    needs_only: tuple[str, ...] = ()
    """If set, overrides the required CSV columns, for jobs that do not build the typed table."""

    @property
    def needed_columns(self) -> tuple[str, ...]:
        """The columns required to load a CSV."""
        if self.needs_only:
            return self.needs_only
        country_cols = ("country",) if self.country else ()
        time_cols = (self.time_field,) if self.time_field else ()
        return (*country_cols, *time_cols, *self.keys, *self.measures)

    @property
    def fields(self) -> tuple[str, ...]:
        """All CSV columns read by any job."""
        return (*self.needed_columns, *self.attributes)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns of the typed table."""
        return ("date_time", *self.keys, *self.measures)

    @property
    def schema(self) -> str:
        """The DDL schema of the typed table."""
        key_fields = [f"{name} string" for name in self.keys]
        return ", ".join(
            [
                "date_time timestamp_ntz",
                *key_fields,
                *(f"{name} float" for name in self.measures),
            ]
        )

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the raw table."""
        fields = ", ".join(f"{name} string" for name in self.fields)
        return f"file_name string, line_no bigint, delivered_at timestamp_ntz, {fields}"


MOVEMENT = Dataset(
    table="movement_adm",
    raw_table="movement_rows",
    folder=f"{MOBILITY_FOLDER}/[Archived] Movement (Regions) v1",
    keys=("start_polygon_id", "end_polygon_id"),
    measures=("n_baseline", "n_crisis"),
)
POPULATION = Dataset(
    table="population_adm",
    raw_table="population_rows",
    folder=f"{MOBILITY_FOLDER}/[Archived] Population (Regions) v1",
    keys=("polygon_name",),
    measures=("n_baseline", "n_crisis", "density_baseline", "density_crisis"),
)
TILE_POPULATION = Dataset(
    table="population_tile",
    raw_table="tile_population_rows",
    folder=f"{MOBILITY_FOLDER}/[Archived] Population (Tiles) v1",
    keys=("quadkey",),
    measures=POPULATION.measures,
    attributes=("lat", "lon"),
)
TILE_MOVEMENT = Dataset(
    table="movement_tile",
    raw_table="tile_movement_rows",
    folder=f"{MOBILITY_FOLDER}/[Archived] Movement (Tiles) v1",
    keys=("start_quadkey", "end_quadkey"),
    measures=("n_crisis", "n_baseline"),
)
COLOCATION = Dataset(
    table="colocation",
    raw_table="colocation_rows",
    folder=f"{MOBILITY_FOLDER}/[Archived] Colocation",
    keys=("polygon1_id", "polygon2_id"),
    measures=("link_value",),
    main_measure="link_value",
    time_field=None,
    daily=True,
    attributes=("polygon1_name", "latitude_1", "longitude_1"),
)
# Health series are stored as one table per indicator, each named iss_{indicator}.
HEALTH = Dataset(
    table="iss",
    raw_table="health_rows",
    folder="iss_data",
    keys=(),
    measures=("casi_media7gg",),
    main_measure="casi_media7gg",
    time_field="data",
    daily=True,
    country=None,
)

MOBILITY_DATASETS = (MOVEMENT, POPULATION, TILE_POPULATION, TILE_MOVEMENT, COLOCATION)
DATASETS = (*MOBILITY_DATASETS, HEALTH)
