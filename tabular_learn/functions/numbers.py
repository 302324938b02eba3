"""Number text in tab-separated cells, as Column expressions.

A cell is a number when, trimmed of spaces, it is decimal or hexadecimal
floating-point text with an optional sign, exponent and ``d``/``f`` suffix, or one
of the words NaN, Infinity, nan, inf. Spark's own cast is looser (it trims tabs
and carriage returns, accepts INF) and stricter elsewhere (it rejects -nan), so
validity is decided by one pattern and the value by the cast plus the words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?"
_HEX = r"0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+[fFdD]?"
_WORDS = r"NaN|Infinity|nan|inf"
NUMBER_PATTERN = rf"^[+-]?({_WORDS}|{_DECIMAL}|{_HEX})\z"


def strip_line(line: Column) -> Column:
    """Remove one final carriage return, then every trailing tab."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r"\t+\z", "")


def split_cells(stripped: Column) -> Column:
    """Cells of a stripped line; an empty line is one empty cell."""
    return F.split(stripped, "\t", -1)


def is_number(cell: Column) -> Column:
    return F.coalesce(F.trim(cell).rlike(NUMBER_PATTERN), F.lit(False))


def number_value(cell: Column) -> Column:
    """The double a cell denotes, or null when it is not a number."""
    text = F.trim(cell)
    word = F.lower(F.regexp_replace(text, r"^[+-]", ""))
    negative = text.startswith("-")
    inf = F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(~is_number(cell), F.lit(None).cast("double"))
        .when(word == "nan", F.lit(float("nan")))
        .when(word.isin("inf", "infinity"), inf)
        .otherwise(text.try_cast("double"))
    )


def parse_cells(cells: Column) -> Column:
    """Array of cell texts to array of doubles, null where a cell is not a number."""
    return F.transform(cells, number_value)


def is_whole(value: Column) -> Column:
    """True for finite whole numbers; NaN and infinities are not whole."""
    return F.coalesce((value % 1) == 0, F.lit(False))
