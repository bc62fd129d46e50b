"""Split CSV records with any number of fields into arrays.

``from_csv`` requires one schema for all rows and hides how many fields a record had. Each delivered
file has a different header, so its records are split into arrays instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

BACKSLASH = "backslash"
DOUBLED = "doubled"
DIALECTS = (BACKSLASH, DOUBLED)

# Per dialect: the escaped quote sequence, and a regex for the content of a quoted field.
# The quantifiers are possessive, so a field of any length is matched without recursion.
_QUOTING = {
    BACKSLASH: ('\\"', r'(?:[^"\\]++|\\"?+)*+'),
    DOUBLED: ('""', r'(?:[^"]++|"")*+'),
}


def split_fields(record: Column, dialect: Column) -> Column:
    """Split a record into unquoted fields. An unclosed quote extends to the end of the record."""
    return (
        when(~record.contains('"'), split(record, ","))
        .when(dialect == DOUBLED, _split_quoted(record, DOUBLED))
        .otherwise(_split_quoted(record, BACKSLASH))
    )


def _split_quoted(record: Column, dialect: str) -> Column:
    escaped_quote, content_pattern = _QUOTING[dialect]

    def unquote(field: Column) -> Column:
        content = regexp_replace(field, f'\\A"({content_pattern})"?', "$1")
        unescaped = replace(content, lit(escaped_quote), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    field_pattern = lit(f',((?:[^,"]++|"{content_pattern}"?+)*+)')
    return transform(
        regexp_extract_all(concat(lit(","), record), field_pattern), unquote
    )


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return trim(line) == ""


def quote_count(line: Column) -> Column:
    """Count the double quotes in the line."""
    return octet_length(line) - octet_length(replace(line, lit('"')))


def normalized_name(header: Column) -> Column:
    """Trim and lowercase a header name, and replace each remaining space with ``_``."""
    return translate(lower(trim(header)), " ", "_")
