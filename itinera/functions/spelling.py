"""Name normalisation and fuzzy matching. Spark has no Unicode decomposition, so normalisation uses a pandas UDF."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from itinera.session import pickle_module_by_value


def _normalise_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return (
        "".join(char for char in decomposed if unicodedata.category(char)[0] != "M")
        .lower()
        .strip(" ")
    )


def _normalise_names(names: pd.Series) -> pd.Series:
    return names.map(_normalise_name, na_action="ignore")


def folded(name: Column) -> Column:
    """Normalise a name by removing accents, lowercasing and trimming spaces."""
    return F.pandas_udf(_normalise_names, "string")(name)


def one_edit_patterns(text: Column) -> Column:
    """Return hashes of every variant of the text with one wildcard inserted or substituted for a character.

    Two strings share a pattern if and only if their Levenshtein distance is at most 1, counting
    insertions, deletions and substitutions of code points.
    """

    def hash_pattern(position: Column, n_replaced: int) -> Column:
        remaining_text = F.concat(
            F.left(text, position), F.substr(text, position + 1 + n_replaced)
        )
        return F.unhex(
            F.md5(F.concat(position.cast("string"), F.lit(":"), remaining_text))
        )

    positions = F.sequence(F.lit(0), F.length(text))
    return F.array_union(
        F.transform(positions, lambda position: hash_pattern(position, 0)),
        F.transform(positions, lambda position: hash_pattern(position, 1)),
    )


pickle_module_by_value(__name__)
