"""Unpivot film rows to long format, one row per cell, so all columns can be processed uniformly."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct

from matinee.schema import FILM_COLUMNS, FILM_KEY, NUMERIC_COLUMNS

DETAIL_COLUMNS = tuple(name for name in FILM_COLUMNS if name not in FILM_KEY)
CELL = ("column_name", "text", "number")


def cell_field(name: str) -> str:
    """Return the name of the ``film_cells`` field that holds the given column's values."""
    return "number" if name in NUMERIC_COLUMNS else "text"


def film_cells(columns: Sequence[str] = DETAIL_COLUMNS) -> Column:
    """Unpivot a cleaned film into one row per column, with ``column_name`` and the value in ``text`` or ``number``."""

    def make_cell(name: str) -> Column:
        fields = {"text": lit(None).cast("string"), "number": lit(None).cast("double")}
        fields[cell_field(name)] = col(name)
        return struct(
            lit(name).alias("column_name"),
            *(value.alias(field) for field, value in fields.items())
        )

    return inline(array(*map(make_cell, columns)))
