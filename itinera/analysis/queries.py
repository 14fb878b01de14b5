"""Query entry points that run the analyses on a directory of raw tables or a prepared warehouse."""

from pyspark.sql import DataFrame, SparkSession

from itinera.analysis import (
    clusters,
    colocation,
    epidemic,
    forecast,
    geography,
    imputation,
    lockdown,
    mobility,
    network,
    outbreak,
    population,
    regimes,
    sketches,
)
from itinera.operators.cleaning import select_well_formed
from itinera.plans.inputs import RawInputs, inputs_at
from itinera.sources.datasets import (
    COLOCATION,
    MOVEMENT,
    TILE_MOVEMENT,
    TILE_POPULATION,
)
from itinera.sources.warehouse import Warehouse


def rolling_week_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the daily transfer matrix over a centred 7-day window, with each origin's row summing to 1."""
    return mobility.rolling_transfer_matrix(inputs_at(spark, data_dir).flows())


def daily_mobility_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel relative to the baseline and the share who stayed, per province and day."""
    return mobility.mobility_change(inputs_at(spark, data_dir).flows())


def daily_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's daily net flow (inflow minus outflow) and its running total."""
    return mobility.net_flows(inputs_at(spark, data_dir).flows())


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each province's top five destinations per week, with their previous week's rank."""
    return mobility.rank_destinations(inputs_at(spark, data_dir).flows())


def weekly_rhythm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each province's departures by weekday and hour."""
    return mobility.weekly_departure_stats(inputs_at(spark, data_dir).flows())


def transfer_matrix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the week-on-week drift in each origin's movement probabilities."""
    return mobility.matrix_drift(inputs_at(spark, data_dir).flows())


def low_mobility_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each province's lockdown-like episodes: consecutive days with travel far below the baseline."""
    return mobility.find_low_mobility_episodes(inputs_at(spark, data_dir).flows())


def outflow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a province's outflow spikes or drops relative to the surrounding days."""
    return mobility.detect_anomalies(inputs_at(spark, data_dir).flows())


def destination_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each province's weekly destination diversity and flow reciprocity."""
    return mobility.compute_destination_diversity(inputs_at(spark, data_dir).flows())


def flow_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily movement by distance band, to show whether long trips fell more than short ones."""
    inputs = inputs_at(spark, data_dir)
    return geography.aggregate_by_distance_band(
        inputs.cleaned(MOVEMENT), inputs.regions()
    )


def gravity_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gravity model of travel for each week, to track distance decay over time."""
    inputs = inputs_at(spark, data_dir)
    return geography.fit_gravity_model(inputs.cleaned(MOVEMENT), inputs.regions())


def coarse_tile_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tile-level movement into daily flows and probabilities on a coarser grid."""
    return geography.roll_up_tile_flows(
        inputs_at(spark, data_dir).cleaned(TILE_MOVEMENT)
    )


def tile_nearest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tiles to regions by assigning every tile to its nearest polygon."""
    inputs = inputs_at(spark, data_dir)
    return geography.find_nearest_regions(inputs.tiles(), inputs.regions())


def filled_population_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular eight-hour population series per province by interpolating missing slots."""
    return population.interpolate_population(inputs_at(spark, data_dir).population())


def province_population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's people per square kilometre, weighting by area since densities are not additive."""
    inputs = RawInputs(spark, data_dir)
    return population.compute_densities(inputs.latest_population(), inputs.lookup())


def overnight_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each province's gain or loss of residents from its overnight population."""
    inputs = RawInputs(spark, data_dir)
    return population.compute_displacement(inputs.latest_population(), inputs.lookup())


def tile_population_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll tile population up to coarser zoom levels for maps, per time slot."""
    return population.build_tile_pyramid(
        inputs_at(spark, data_dir).cleaned(TILE_POPULATION)
    )


def tile_population_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the local population maxima on the tile grid in each time slot."""
    return population.find_hotspots(inputs_at(spark, data_dir).cleaned(TILE_POPULATION))


def province_colocation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly colocation into a province-to-province matrix, pairing each link with its reverse."""
    inputs = inputs_at(spark, data_dir)
    return colocation.with_reverse_links(
        colocation.aggregate_province_links(inputs.cleaned(COLOCATION), inputs.lookup())
    )


def flows_with_latest_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily province flow to the most recent weekly colocation value for the same pair."""
    inputs = inputs_at(spark, data_dir)
    links = colocation.aggregate_province_links(
        inputs.cleaned(COLOCATION), inputs.lookup()
    )
    return colocation.with_latest_link(inputs.flows(), links)


def colocation_case_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's weekly exposure risk from case counts weighted by colocation probability."""
    inputs = RawInputs(spark, data_dir)
    links = colocation.aggregate_province_links(
        inputs.latest(COLOCATION), inputs.lookup()
    )
    return colocation.compute_case_exposure(links, inputs.latest_cases())


def province_day_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a panel table of movement, population and cases, with one row per province and day."""
    inputs = inputs_at(spark, data_dir)
    panel = epidemic.build_daily_panel(
        inputs.flows(), inputs.population(), inputs.cases()
    )
    return Warehouse.at(spark, output_dir).replace("province_day_panel", panel)


def health_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all four health indicators into a wide table keyed by province and day."""
    inputs = inputs_at(spark, data_dir)
    return epidemic.build_indicator_panel(inputs.health(), inputs.lookup())


def case_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cases per 100,000 usual residents, and rank the provinces on each day."""
    inputs = inputs_at(spark, data_dir)
    return epidemic.compute_incidence(inputs.cases(), inputs.population())


def weekly_case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's week-on-week case growth and the implied doubling or halving time."""
    return epidemic.weekly_growth(inputs_at(spark, data_dir).cases())


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number per province and day; values above 1 indicate growth."""
    return epidemic.estimate_reproduction_numbers(
        RawInputs(spark, data_dir).latest_cases()
    )


def case_wave_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the onset, peak and decline dates of the epidemic wave in each province."""
    return epidemic.wave_timing(inputs_at(spark, data_dir).cases())


def imported_case_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of imported cases per province and day."""
    inputs = inputs_at(spark, data_dir)
    return epidemic.estimate_imported_cases(
        inputs.flows(), inputs.population(), inputs.cases()
    )


def mobility_case_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each province's travel with its later case growth, at lags of up to three weeks."""
    inputs = inputs_at(spark, data_dir)
    return epidemic.lag_correlation(inputs.flows(), inputs.cases())


def stationary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stationary distribution over provinces implied by the movement probabilities."""
    return network.compute_pagerank(inputs_at(spark, data_dir).flows())


def mobility_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group provinces into travel basins: the connected components of the graph of dominant flows."""
    return network.find_basins(inputs_at(spark, data_dir).flows())


def effective_distance_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's effective distance from the busiest origin, a predictor of outbreak arrival order."""
    return network.effective_distances(inputs_at(spark, data_dir).flows())


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when substantial flows could first carry an outbreak from the busiest origin to each province."""
    return network.earliest_arrivals(inputs_at(spark, data_dir).flows())


def propagate_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the initial population through the sequence of daily transfer matrices."""
    inputs = inputs_at(spark, data_dir)
    return network.propagated_population(inputs.flows(), inputs.population())


def simulate_epidemic_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outbreak under observed and baseline travel, to show the effect of reduced mobility."""
    inputs = inputs_at(spark, data_dir)
    return outbreak.simulate(inputs.flows(), inputs.population())


def mobility_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of provinces whose travel is mostly internal."""
    return network.detect_travel_communities(inputs_at(spark, data_dir).flows())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct polygon routes are in use per day and per trailing week."""
    return sketches.count_distinct_routes(inputs_at(spark, data_dir).cleaned(MOVEMENT))


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of flow sizes between polygons."""
    return sketches.flow_quantiles(inputs_at(spark, data_dir).cleaned(MOVEMENT))


def approx_heavy_tile_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: the tile-to-tile routes that carry a large share of all travellers."""
    return sketches.find_heavy_hitter_routes(
        inputs_at(spark, data_dir).cleaned(TILE_MOVEMENT)
    )


def province_mobility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster provinces by their typical weekly departure profile."""
    return clusters.cluster_profiles(
        clusters.build_departure_profiles(inputs_at(spark, data_dir).flows())
    )


def mobility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the crisis into three phases by detecting change points in the daily transfer matrices."""
    return regimes.segment_phases(inputs_at(spark, data_dir).flows())


def case_forecast_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on past cases and mobility, forecast the held-out final week, and report the error."""
    inputs = inputs_at(spark, data_dir)
    forecasts = forecast.forecast_holdout(inputs.flows(), inputs.cases())
    return forecast.write_forecasts_with_metrics(
        forecasts, Warehouse.at(spark, output_dir)
    )


def withheld_flow_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the counts that the provider withholds, so that province totals are not biased downwards."""
    inputs = RawInputs(spark, data_dir)
    return imputation.impute_outflows(
        select_well_formed(inputs.rows(MOVEMENT), MOVEMENT), inputs.lookup()
    )


def lockdown_effect_on_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of reduced mobility on case growth across provinces, with its uncertainty."""
    inputs = inputs_at(spark, data_dir)
    return lockdown.estimate_lockdown_effect(
        inputs.flows(), inputs.population(), inputs.cases()
    )
