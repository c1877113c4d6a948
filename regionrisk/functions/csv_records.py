"""Strict parsing of individual CSV lines and cells.

`from_csv` silently repairs malformed quoting and requires one schema for all lines. Each upload has its own
header and malformed lines must be reported, so lines are validated against RFC 4180 here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *-?[0-9]{1,9}(?:\.0)? *\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?+[0-9]++))?+ *+\z"
)

# Cell values that are treated as null.
NULL_MARKERS = ("", "NA")


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted cells. Return null if the line is null or malformed."""
    quoted_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(quoted_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def strip_bom(line: Column | str) -> Column:
    """Remove a leading byte order mark (BOM), which some editors add at the start of a file."""
    return F.regexp_replace(line, "\\A\ufeff", "")


def null_if_missing(cell: Column) -> Column:
    """Replace values in `NULL_MARKERS` with null."""
    return F.when(~cell.isin(*NULL_MARKERS), cell)


def parse_integer(cell: Column) -> Column:
    """Parse a count or year such as `12`, ` -3 ` or `12.0`. Return null for invalid input."""
    return F.when(
        cell.rlike(_INTEGER_PATTERN), F.substring_index(cell, ".", 1).try_cast("bigint")
    )


def decimal_number(cell: Column) -> Column:
    """Parse a number such as `+5`, `12.00`, `.5` or `1e3` as a double. Return null if invalid or not finite."""
    value = cell.try_cast("double")
    return F.when(cell.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_exact_integer(cell: Column, integer_type: str = "bigint") -> Column:
    """Parse a decimal string as `integer_type` without rounding. Return null if invalid, fractional or out of range."""
    int_part, frac_part, exponent = (
        F.regexp_extract(cell, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(int_part, frac_part), F.lit("0")))
    is_integer = num_digits <= F.greatest(
        F.length(int_part) + F.coalesce(exponent.try_cast("double"), F.lit(0)), F.lit(0)
    )
    via_decimal = F.when(
        cell.rlike(_DECIMAL_PATTERN) & is_integer,
        F.trim(cell).try_cast("decimal(38, 0)").try_cast(integer_type),
    )
    return F.when(cell.rlike(r"\A-?[0-9]++\z"), cell.try_cast(integer_type)).otherwise(
        via_decimal
    )
