"""Weekly colocation probabilities between provinces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.periods import week_start
from itinera.operators.flows import PAIR_KEYS, by_date, by_week, daily
from itinera.operators.joins import skew_join
from itinera.operators.provinces import POLYGON_IDS, map_to_provinces
from itinera.operators.series import join_as_of

LINK_KEYS = ("province1_id", "province2_id")


def aggregate_province_links(colocation: DataFrame, lookup: DataFrame) -> DataFrame:
    """Average ``link_value`` per date and directed province pair, since the probabilities are not additive."""
    mapped = map_to_provinces(
        colocation,
        lookup,
        POLYGON_IDS,
        dict(zip(("polygon1_id", "polygon2_id"), LINK_KEYS)),
    )
    return mapped.groupBy(by_date(), *LINK_KEYS).agg(
        F.count("*").alias("n_links"), F.avg("link_value").alias("link_value")
    )


def with_reverse_links(links: DataFrame) -> DataFrame:
    """Add the reverse link's value for the same date. Each window partition has at most two rows."""
    province1, province2 = (F.col(key) for key in LINK_KEYS)
    pair_window = Window.partitionBy(
        "date", F.least(*LINK_KEYS), F.greatest(*LINK_KEYS)
    ).orderBy(province1)
    reverse_value = F.coalesce(
        F.lead("link_value").over(pair_window), F.lag("link_value").over(pair_window)
    )
    return links.withColumn(
        "reverse_link_value",
        F.when(province1 == province2, F.col("link_value")).otherwise(reverse_value),
    )


def with_latest_link(flows: DataFrame, links: DataFrame) -> DataFrame:
    """As-of join daily flows to each pair's latest link on or before the flow date, with no lookback limit."""
    link_history = links.withColumnsRenamed(dict(zip(LINK_KEYS, PAIR_KEYS))).select(
        "date", *PAIR_KEYS, F.col("date").alias("link_date"), "link_value"
    )
    return join_as_of(daily(flows).drop("n_baseline"), link_history, PAIR_KEYS, "date")


def compute_case_exposure(links: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute expected per-person exposure to local and external cases for each link date and province.

    A link is the probability of colocation with a given person in the other province, so it weights that province's
    mean daily cases in the link's calendar week. ``known_share`` is the fraction of links with case data.
    """
    is_local = F.col(LINK_KEYS[0]) == F.col(LINK_KEYS[1])
    mean_cases = cases.groupBy(by_week(), F.col("province_id").alias(LINK_KEYS[1])).agg(
        F.avg("cases").alias("cases")
    )
    joined = skew_join(
        links.withColumn("week_start", week_start("date")),
        mean_cases,
        ["week_start", LINK_KEYS[1]],
        "left",
    )
    exposure = F.col("link_value") * F.col("cases")
    return joined.groupBy("date", F.col(LINK_KEYS[0]).alias("province_id")).agg(
        F.sum(F.when(is_local, exposure)).alias("home_exposure"),
        F.sum(F.when(~is_local, exposure)).alias("outside_exposure"),
        F.count(F.when(~is_local, exposure)).alias("n_sources"),
        (F.count("cases") / F.count("*")).alias("known_share"),
    )
