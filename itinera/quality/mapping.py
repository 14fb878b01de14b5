"""Data quality checks for the province mapping, which silently drops unmapped keys and duplicates rows on repeated aliases."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.periods import day_of
from itinera.functions.spelling import folded, one_edit_patterns
from itinera.operators.cleaning import allowed_provinces, in_country
from itinera.operators.joins import skew_join, with_group_totals
from itinera.operators.provinces import (
    ALIAS_KINDS,
    HEALTH_NAMES,
    POLYGON_IDS,
    POLYGON_NAMES,
    AliasKind,
    alias_table,
)
from itinera.sources.datasets import POPULATION


def find_unmapped_keys(
    movement: DataFrame, population: DataFrame, health: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return the ids and names in the cleaned data that match no alias, with the row count and amount dropped.

    Null and empty keys are reported with an empty ``raw_key``.
    """

    def summarize_unmapped(
        df: DataFrame, key_cols: dict[str, str], measure: str, kind: AliasKind
    ) -> DataFrame:
        key_structs = [
            F.struct(F.lit(source).alias("source"), F.col(key).alias("raw_key"))
            for source, key in key_cols.items()
        ]
        key_stats = (
            df.select(F.inline(F.array(*key_structs)), "date_time", measure)
            .groupBy("source", "raw_key")
            .agg(
                F.count("*").alias("n_rows"),
                F.sum(measure).alias("amount"),
                day_of(F.min("date_time")).alias("first_date"),
                day_of(F.max("date_time")).alias("last_date"),
            )
        )
        aliases = alias_table(lookup, kind).select(F.col(kind.column).alias("raw_key"))
        return key_stats.join(aliases, "raw_key", "left_anti").select(
            *key_stats.columns
        )

    movement_key_cols = {
        "movement_start": "start_polygon_id",
        "movement_end": "end_polygon_id",
    }
    reports = [
        summarize_unmapped(movement, movement_key_cols, "n_crisis", POLYGON_IDS),
        summarize_unmapped(
            population, {"population": "polygon_name"}, "n_crisis", POLYGON_NAMES
        ),
        summarize_unmapped(health, {"health": "province"}, "cases", HEALTH_NAMES),
    ]
    return reduce(DataFrame.unionByName, reports).fillna("", "raw_key")


def _explode_name_patterns(df: DataFrame, name_col: str) -> DataFrame:
    """Explode each row into match keys: its normalized name at ``distance`` 0 and its one-edit patterns at distance 1."""
    normalized_name = F.col("folded")
    patterns = F.concat(
        F.array(F.unhex(F.md5(normalized_name))), one_edit_patterns(normalized_name)
    )
    normalized = df.withColumn("folded", folded(F.col(name_col)))
    exploded = normalized.select(
        *df.columns, F.posexplode(patterns).alias("index", "pattern")
    )
    return exploded.withColumn("distance", F.least("index", F.lit(1))).drop("index")


def suggest_aliases(population_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Suggest the closest alias for each unmapped polygon name, within edit distance 1 after normalization.

    Names are joined to aliases on wildcard patterns. Each pattern is first reduced to its best
    alias, which avoids a many-to-many join even when many names are similar.
    """
    aliases = (
        alias_table(lookup, POLYGON_NAMES)
        .toDF("alias", "province_id")
        .filter(F.col("alias") != "")
    )
    named_rows = population_rows.filter(
        in_country(POPULATION) & (F.col("polygon_name") != "")
    )
    name_counts = named_rows.groupBy("polygon_name").agg(F.count("*").alias("n_rows"))
    unmapped = name_counts.join(
        aliases, F.col("polygon_name") == F.col("alias"), "left_anti"
    )
    best_match = F.min(F.struct("distance", "alias", "province_id")).alias("match")
    # Force a sort-merge join: Spark estimates the patterns at about the lookup file's size and would broadcast them all.
    best_per_pattern = (
        _explode_name_patterns(aliases, "alias")
        .groupBy("pattern", "distance")
        .agg(best_match)
        .hint("merge")
    )
    candidates = skew_join(
        _explode_name_patterns(unmapped, "polygon_name"),
        best_per_pattern,
        ["pattern", "distance"],
        "left",
    )
    matched = candidates.groupBy("polygon_name", "n_rows").agg(
        F.min("match").alias("match")
    )
    return matched.select(
        "polygon_name", "n_rows", "match.alias", "match.province_id", "match.distance"
    )


def find_alias_conflicts(lookup: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Find lookup and allow-list entries that would duplicate or drop rows.

    An alias may be ``shared`` by provinces, ``repeated`` in a cell, ``empty``, or a health name that
    is ``not_listed``. An allow-list name that matches no alias is reported as ``no_province``.
    """
    alias_structs = [
        F.struct(F.lit(kind.name).alias("alias_kind"), kind.pieces().alias("pieces"))
        for kind in ALIAS_KINDS
    ]
    aliases = lookup.select(
        "province_id", F.inline(F.array(*alias_structs))
    ).withColumn("alias", F.explode_outer("pieces"))
    alias_counts = (
        aliases.fillna("", "alias")
        .groupBy("alias_kind", "alias", "province_id")
        .count()
    )
    allowed = allowed_provinces(allow_list).select(
        F.lit(HEALTH_NAMES.name).alias("alias_kind"),
        F.col("province").alias("alias"),
        F.lit(True).alias("listed"),
    )
    alias_key = ["alias_kind", "alias"]
    alias_stats = skew_join(
        with_group_totals(alias_counts, alias_key, n_provinces=F.count("*")),
        allowed,
        alias_key,
        "left",
    )
    has_alias = F.col("alias") != ""
    checks: dict[str, Column] = {
        "shared": has_alias & (F.col("n_provinces") > 1),
        "repeated": has_alias & (F.col("count") > 1),
        "empty": ~has_alias,
        "not_listed": has_alias
        & (F.col("alias_kind") == HEALTH_NAMES.name)
        & F.isnull("listed"),
    }
    problems = F.array(
        *[F.when(condition, problem) for problem, condition in checks.items()]
    )
    findings = alias_stats.select(
        F.explode(problems).alias("problem"), *alias_key, "province_id"
    )
    unmatched = allowed.join(
        alias_counts.select(*alias_key).distinct(), alias_key, "left_anti"
    )
    return findings.dropna(subset="problem").union(
        unmatched.select(F.lit("no_province"), *alias_key, F.lit(""))
    )
