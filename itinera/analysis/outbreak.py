"""Outbreak simulation using a metapopulation SIR model with daily commuting between provinces.

On each date residents travel to their destinations, mix with everyone present, and return home. This
takes two multiplications by the date's transfer matrix: an outbound pass computes the prevalence at
each destination, and a return pass computes the exposure of each province's residents.

The matrices are stored as integer counts, with one row per pair covering all scenarios and a batch of
days. Counts are normalized by origin totals on the fly, so shares are never shuffled or stored.
"""

import datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.numeric import ratio, sum_where
from itinera.operators import markov
from itinera.operators.flows import PAIR_KEYS, daily
from itinera.operators.series import materialize_with_dates
from itinera.session import drop_materialized, materialize, materialize_with_metrics

# Maps each scenario to the flow measure that drives it.
SCENARIOS = {"observed": "n_crisis", "baseline": "n_baseline"}

_DAYS_PER_BATCH = markov.STEPS_PER_WRITE // 2
_EPOCH = datetime.date(1970, 1, 1)
_STATES = ("susceptible", "infectious")
_STATE_COLUMNS = [f"{state}_{scenario}" for state in _STATES for scenario in SCENARIOS]


def _batch_position(date: datetime.date) -> tuple[int, int]:
    """Return a date's batch ID and its day offset within that batch."""
    return divmod((date - _EPOCH).days, _DAYS_PER_BATCH)


def _traveller_count(day: int, scenario: str) -> Column:
    return F.col("people")[day * len(SCENARIOS) + list(SCENARIOS).index(scenario)]


def _routes(daily_flows: DataFrame) -> DataFrame:
    """Return the distinct (``src``, ``dst``) pairs with a flow in either direction."""
    pairs = daily_flows.select(*PAIR_KEYS).distinct()
    return (
        pairs.select(F.stack(F.lit(2), *PAIR_KEYS, *reversed(PAIR_KEYS)))
        .toDF("src", "dst")
        .distinct()
    )


def _build_round_trip_edges(
    daily_flows: DataFrame, nodes: DataFrame, batch_ids: list[int]
) -> DataFrame:
    """Build the outbound and return (``back``) edges for each batch (``stretch``).

    The ``people`` array holds each edge's traveller counts by day and scenario.
    """
    epoch_day = F.unix_date("date")
    counts = [
        sum_where(
            (F.pmod(epoch_day, F.lit(_DAYS_PER_BATCH)) == day) & (F.col(measure) > 0),
            measure,
        )
        for day in range(_DAYS_PER_BATCH)
        for measure in SCENARIOS.values()
    ]
    trips = daily_flows.groupBy(F.floor(epoch_day / _DAYS_PER_BATCH), *PAIR_KEYS).agg(
        F.array(*counts), F.lit(False)
    )
    self_loops = nodes.select(
        F.explode(F.lit(batch_ids)),
        "node",
        "node",
        F.lit([0] * len(counts)),
        F.lit(True),
    )
    edges = trips.union(self_loops).toDF("stretch", "src", "dst", "people", "carries")
    directions = F.stack(
        F.lit(2), F.lit(False), "src", "dst", F.lit(True), "dst", "src"
    ).alias("back", "src", "dst")
    hubs = materialize(nodes.filter(F.col("n_copies") > 1))
    matrices = materialize(
        markov.split_hubs(
            edges.select("stretch", directions, "people", "carries"), hubs
        ),
        "stretch",
    )
    drop_materialized(hubs)
    return matrices


def _propagate_along_edges(
    nodes: DataFrame, edges: DataFrame, messages: dict[str, Column]
) -> DataFrame:
    """Run one message-passing step along the edges.

    Provinces outside the simulation have no self-loop to carry ``residents`` forward and are filtered out.
    """
    return markov.propagate_step(nodes, edges, messages).filter(
        F.isnotnull("residents")
    )


def _simulate_day(
    nodes: DataFrame,
    out_edges: DataFrame,
    return_edges: DataFrame,
    day: int,
    rates: tuple[float, float],
) -> DataFrame:
    """Advance the nodes by one day and snapshot the new states in columns suffixed with the day offset."""
    transmission_rate, recovery_rate = rates
    visitors, risks, contacts, states = {}, {}, {}, {}
    for scenario in SCENARIOS:
        travellers = _traveller_count(day, scenario)
        total = F.col(f"total_{scenario}_{day}")
        risk = F.col(f"risk_{scenario}")
        susceptible, infectious = (F.col(f"{state}_{scenario}") for state in _STATES)
        # If a node has no trips, all its residents follow the self-loop and are exposed to the local risk.
        share = F.coalesce(ratio(travellers, total), F.col("carries").cast("double"))
        visitors |= {
            f"present_{scenario}": share * F.col("residents"),
            f"spreading_{scenario}": share * infectious,
        }
        risks[f"risk_{scenario}"] = ratio(
            f"spreading_{scenario}", f"present_{scenario}"
        )
        contacts[f"contacts_{scenario}"] = travellers * risk
        new_infections = (
            transmission_rate
            * susceptible
            * F.coalesce(ratio(f"contacts_{scenario}", total), risk)
        )
        states[f"susceptible_{scenario}"] = susceptible - new_infections
        states[f"infectious_{scenario}"] = (
            1 - recovery_rate
        ) * infectious + new_infections
    nodes_with_risk = (
        _propagate_along_edges(nodes, out_edges, visitors)
        .withColumns(risks)
        .drop(*visitors)
    )
    snapshots = {f"{name}_{day}": state for name, state in states.items()}
    updated_nodes = _propagate_along_edges(
        nodes_with_risk, return_edges, contacts
    ).withColumns(states | snapshots)
    return updated_nodes.drop(
        *risks, *contacts, *[f"total_{scenario}_{day}" for scenario in SCENARIOS]
    )


def _simulate_batch(
    nodes: DataFrame, edges: DataFrame, days: list[int], rates: tuple[float, float]
) -> DataFrame:
    """Compute the origin totals, simulate the given days of one batch, and materialize the resulting nodes."""
    out_edges = edges.filter("NOT back")
    return_edges = edges.filter("back")
    totals = {
        f"total_{scenario}_{day}": _traveller_count(day, scenario)
        for day in days
        for scenario in SCENARIOS
    }
    nodes = _propagate_along_edges(nodes, return_edges, totals)
    for day in days:
        nodes = _simulate_day(nodes, out_edges, return_edges, day, rates)
    return materialize(nodes)


def _unpivot_states(nodes: DataFrame, dates: dict[int, datetime.date]) -> DataFrame:
    """Unpivot a batch's state snapshots into one row per province, scenario and date."""
    rows = [
        [
            F.lit(scenario),
            F.lit(date.isoformat()).cast("date"),
            *[f"{state}_{scenario}_{day}" for state in _STATES],
        ]
        for day, date in dates.items()
        for scenario in SCENARIOS
    ]
    stacked = F.stack(F.lit(len(rows)), *[column for row in rows for column in row])
    return nodes.filter(F.col("copy") == 0).select(
        "node", "residents", stacked.alias("scenario", "date", *_STATES)
    )


def simulate(
    flows: DataFrame,
    population: DataFrame,
    transmission_rate: float = 0.3,
    recovery_rate: float = 1 / 7,
    seed_fraction: float = 0.01,
) -> DataFrame:
    """Simulate each province's ``susceptible``, ``infectious`` and ``recovered`` counts after every date with flows.

    A province's resident count is its median population, which must be positive for it to be included.
    Initially, ``seed_fraction`` of the most populous province is infectious. Residents of a province
    with no trips stay at home.
    """
    daily_flows, dates = materialize_with_dates(daily(flows))
    provinces, metrics = materialize_with_metrics(
        population.groupBy("province_id")
        .agg(F.median("n_crisis").alias("residents"))
        .filter(F.col("residents") > 0),
        province=F.min(F.struct(-F.col("residents"), "province_id"))["province_id"],
    )
    seed_cases = F.when(
        F.col("province_id") == F.lit(metrics["province"]), seed_fraction
    ).otherwise(0.0) * F.col("residents")
    initial_nodes = provinces.select(
        F.col("province_id").alias("node"),
        "residents",
        *[
            (F.col("residents") - seed_cases).alias(f"susceptible_{scenario}")
            for scenario in SCENARIOS
        ],
        *[seed_cases.alias(f"infectious_{scenario}") for scenario in SCENARIOS],
    )
    initial_snapshot = initial_nodes.withColumns(
        {"copy": F.lit(0)} | {f"{name}_0": F.col(name) for name in _STATE_COLUMNS}
    )
    results = [_unpivot_states(initial_snapshot.limit(0), {0: _EPOCH})]
    if dates:
        by_batch = groupby(dates, lambda date: _batch_position(date)[0])
        batches = {
            batch_id: {_batch_position(date)[1]: date for date in batch_dates}
            for batch_id, batch_dates in by_batch
        }
        nodes_with_counts = materialize(
            markov.with_copy_counts(
                initial_nodes, _routes(daily_flows), markov.EDGES_PER_COPY
            )
        )
        edges = _build_round_trip_edges(daily_flows, nodes_with_counts, list(batches))
        nodes = markov.explode_copies(nodes_with_counts)
        drop_materialized(daily_flows)
        for batch_id, batch_dates in batches.items():
            simulated = _simulate_batch(
                nodes,
                edges.filter(F.col("stretch") == batch_id),
                [*batch_dates],
                (transmission_rate, recovery_rate),
            )
            results.append(_unpivot_states(simulated, batch_dates))
            nodes = simulated.select("node", "copy", "residents", *_STATE_COLUMNS)
        drop_materialized(nodes_with_counts, edges)
    recovered = F.greatest(
        F.col("residents") - F.col("susceptible") - F.col("infectious"), F.lit(0.0)
    )
    return reduce(DataFrame.union, results).select(
        "scenario",
        "date",
        F.col("node").alias("province_id"),
        *_STATES,
        recovered.alias("recovered"),
    )
