"""Extract metadata that providers encode in file names rather than in columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The health agency's indicators: cases, admissions, intensive care and deaths.
INDICATORS = ("positivi", "ricoveri", "terapia_intensiva", "deceduti")

_HEALTH_FILE_PATTERN = rf"(?s)^iss_bydate_(.+)_({'|'.join(INDICATORS)})\.csv\z"


def base_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the parent directory of a path, or an empty string for a top-level file."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def extract_file_date(file_name: Column) -> Column:
    """Extract the text after the last underscore, without the ``.csv`` extension."""
    return F.regexp_replace(F.substring_index(file_name, "_", -1), r"\.csv\z", "")


def health_file_name(province: Column, indicator: Column) -> Column:
    """Build the health agency's file name for a province and indicator."""
    return F.format_string("iss_bydate_%s_%s.csv", province, indicator)


def is_health_file(file_name: Column) -> Column:
    """Check whether a file name matches ``iss_bydate_{province}_{indicator}.csv``."""
    return file_name.rlike(_HEALTH_FILE_PATTERN)


def health_province(file_name: Column) -> Column:
    """Extract the province from a health file name, keeping underscores. Other files give an empty string."""
    return F.regexp_extract(file_name, _HEALTH_FILE_PATTERN, 1)


def health_indicator(file_name: Column) -> Column:
    """Extract the indicator suffix from a health file name."""
    return F.coalesce(
        *[
            F.when(file_name.endswith(f"_{indicator}.csv"), indicator)
            for indicator in INDICATORS
        ]
    )
