"""Parse string columns into numbers and dates. Malformed values become null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, regexp_extract, when

# yyyy, yyyy-m or yyyy-m-d. A full date may be followed by a space or a T and then any text.
_ISO_DATE = r"\A *\d{4}(-\d\d?-\d\d?([ T]|\z)|(-\d\d?)? *\z)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since CSV headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col(quoted(name))


def to_number(column: str) -> Column:
    """Parse a column as a double, preserving NaN. Malformed values and infinities (which corrupt sums) become null."""
    number = f"try_cast({quoted(column)} AS double)"
    return expr(
        f"CASE WHEN {number} != double('inf') AND {number} != double('-inf') THEN {number} END"
    )


def to_year(column: str) -> Column:
    """Parse a year, truncating toward zero so that ``1999.0`` and ``1999.7`` both become 1999."""
    return named(column).try_cast("double").try_cast("int")


def to_iso_date(column: str) -> Column:
    """Parse a year-first date. A missing month or day defaults to 1."""
    text = named(column).cast("string")
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def to_date_like(
    column: str, pattern: str, *, year: int, month: int, day: int
) -> Column:
    """Parse a date from the numbered capture groups of a regex. Non-matching values and invalid dates become null."""
    value = named(column)
    parts = [regexp_extract(value, pattern, group) for group in (year, month, day)]
    return when(value.rlike(pattern), concat_ws("-", *parts).try_cast("date"))
