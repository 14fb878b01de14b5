"""Change point detection: optimal segmentation of the daily transfer matrices into homogeneous phases.

The cost of a segmentation depends only on the inner products between the daily matrices. Spark sums
these over all province pairs, so the search only needs a date-by-date Gram matrix.
"""

from collections.abc import Iterable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.flows import (
    PAIR_KEYS,
    by_date,
    positive_totals,
    with_origin_share,
)
from itinera.operators.series import materialize_with_dates
from itinera.session import pickle_module_by_value

# Cost differences within this fraction of the Gram matrix's trace are treated as rounding error.
_TIE_TOLERANCE = 1e-11


def _inner_products(shares: DataFrame, dates: list[date]) -> np.ndarray:
    """Compute the Gram matrix of the daily share vectors from per-partition partial sums."""
    n_dates = len(dates)
    date_array = np.array(dates, "datetime64[D]")

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dates, n_dates))
        for batch in batches:
            day, share = (
                field.to_numpy(zero_copy_only=False)
                for field in batch["series"].flatten().flatten()
            )
            vectors = np.zeros((len(batch), n_dates))
            vectors[
                batch["series"].value_parent_indices().to_numpy(),
                np.searchsorted(date_array, day),
            ] = share
            # Subtract each series' first value to keep the products small; costs are shift-invariant.
            vectors -= vectors[:, :1].copy()
            gram += vectors.T @ vectors
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(n_dates * n_dates), "product": gram.ravel()}
        )

    pairs = shares.groupBy(*PAIR_KEYS).agg(
        F.collect_list(F.struct("date", "share")).alias("series")
    )
    partial_sums = pairs.select("series").mapInArrow(
        accumulate, "cell bigint, product double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["product"].to_numpy().reshape(n_dates, n_dates)


def _phase_costs(gram: np.ndarray) -> np.ndarray:
    """Return a matrix whose ``[start, end]`` entry is the within-segment sum of squares, with ``end`` exclusive."""
    prefix_sums = np.pad(gram.cumsum(0).cumsum(1), (1, 0))
    cum_squares = np.pad(np.diag(gram).cumsum(), (1, 0))
    diagonal = np.diag(prefix_sums)
    start, end = np.indices(prefix_sums.shape)
    square_of_sum = diagonal[start] + diagonal[end] - 2 * prefix_sums
    return np.where(
        end > start,
        cum_squares[end]
        - cum_squares[start]
        - square_of_sum / np.maximum(end - start, 1),
        np.inf,
    )


def find_change_points(gram: np.ndarray, n_phases: int) -> list[int]:
    """Return the start index of each phase after the first, minimizing the within-phase sum of squares.

    Ties resolve to the earliest change points.
    """
    cost = _phase_costs(gram)
    # suffix_costs[k][start] is the minimum cost of splitting the dates from start onwards into k + 1 phases.
    suffix_costs = [cost[:, -1]]
    for _ in range(n_phases - 2):
        suffix_costs.append((cost + suffix_costs[-1]).min(axis=1))
    phase_starts = [0]
    for suffix_cost in reversed(suffix_costs[: n_phases - 1]):
        total_costs = cost[phase_starts[-1]] + suffix_cost
        phase_starts.append(
            int(
                np.argmax(
                    total_costs <= total_costs.min() + _TIE_TOLERANCE * np.trace(gram)
                )
            )
        )
    return phase_starts[1:]


def segment_phases(flows: DataFrame, n_phases: int = 3) -> DataFrame:
    """Assign a 1-based ``phase`` to each date with travel. With at most ``n_phases`` dates, each is its own phase."""
    totals, dates = materialize_with_dates(positive_totals(flows, by_date()))
    if len(dates) > n_phases:
        change_points = find_change_points(
            _inner_products(with_origin_share(totals, "date"), dates), n_phases
        )
    else:
        change_points = range(1, len(dates))
    phase_ids = 1 + np.searchsorted(change_points, range(len(dates)), side="right")
    phase_table = pa.table(
        {"date": pa.array(dates, pa.date32()), "phase": pa.array(phase_ids, pa.int32())}
    )
    return flows.sparkSession.createDataFrame(phase_table)


pickle_module_by_value(__name__)
