"""Parse CSV lines into arrays of fields.

Spark's CSV reader applies one header to every file in a folder, and ``from_csv`` cannot report how
many fields a line has. Column order varies between source files, so lines are split with built-in
string functions and each file's columns are resolved from its own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?+[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Lines without quotes skip the regex."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, '^"|"("?)', "$1")
    ).otherwise(field)


def column_names(header_line: Column) -> Column:
    """Parse a header line into an ordered array of column names."""
    return F.transform(split_fields(header_line), unquote)
