"""Export of the daily transfer matrices for modelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.numeric import sum_where
from itinera.operators.flows import (
    PAIR_KEYS,
    by_date,
    is_interprovincial,
    positive_totals,
    with_origin_share,
)
from itinera.sources.warehouse import Warehouse

MATRICES = "transfer_matrices"
MANIFEST = "transfer_matrices_manifest"
ROW_SUM_TOLERANCE = 1e-6


def check_row_sums(cells: DataFrame) -> None:
    """Raise ``ValueError`` unless the probabilities sum to 1 for each date and origin."""
    totals = cells.groupBy("date", "start_id").agg(F.sum("probability").alias("total"))
    if invalid := totals.filter(F.abs(F.col("total") - 1) > ROW_SUM_TOLERANCE).first():
        raise ValueError(
            f"The probabilities of {invalid.start_id} on {invalid.date} add up to {invalid.total}."
        )


def export_transfer_matrices(flows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the exported matrices, partitioned by date, and return their manifest.

    Each matrix cell is an origin-destination pair with a positive total that day. Validation and the
    manifest use the written files, so they reflect what downstream consumers will read.
    """
    shares = with_origin_share(positive_totals(flows, by_date()), "date")
    cells = shares.select(
        "date", *PAIR_KEYS, F.col("share").alias("probability"), "n_crisis"
    )
    exported = warehouse.replace(MATRICES, cells, partition_by=["date"])
    check_row_sums(exported)
    manifest = exported.groupBy("date").agg(
        F.count("*").alias("n_cells"),
        F.count_distinct("start_id").alias("n_origins"),
        F.count_distinct("end_id").alias("n_destinations"),
        F.sum("n_crisis").alias("n_crisis"),
        sum_where(~is_interprovincial(), "probability").alias("trace"),
    )
    return warehouse.replace(MANIFEST, manifest)
