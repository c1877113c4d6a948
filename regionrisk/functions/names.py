"""Normalization of state, district and crime type names, and the composite state/district key."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionrisk.functions.text import null_to_empty, strip, title_case
from regionrisk.rules import DISTRICT_ALIASES, STATE_ALIASES, SUBTOTAL_MARKER

Aliases = Sequence[tuple[str, str]]

KEY_SEPARATOR = "|"


def canonical_state(
    state: Column | str = "state", aliases: Aliases = STATE_ALIASES
) -> Column:
    """Return the canonical state name used in reports."""
    return resolve_state_alias(clean_state_name(state), aliases)


def clean_state_name(state: Column | str = "state") -> Column:
    """Uppercase the name, pad `&` with spaces and trim whitespace. Null becomes the empty string.

    Not idempotent: runs of spaces are halved rather than collapsed, so a second pass can shorten a name further.
    """
    padded = F.replace(F.upper(null_to_empty(state)), F.lit("&"), F.lit(" & "))
    return strip(F.replace(padded, F.lit("  "), F.lit(" ")))


def resolve_state_alias(
    cleaned_name: Column, aliases: Aliases = STATE_ALIASES
) -> Column:
    """Map a cleaned state name to its canonical name, falling back to title case if no alias matches."""
    return _lookup_alias(cleaned_name, aliases, title_case(cleaned_name))


def canonical_district(
    district: Column | str = "district", aliases: Aliases = DISTRICT_ALIASES
) -> Column:
    """Return the canonical district name used in reports."""
    return resolve_district_alias(clean_district_name(district), aliases)


def clean_district_name(district: Column | str = "district") -> Column:
    """Uppercase the name, remove dots, replace hyphens with spaces and trim. Null becomes the empty string."""
    without_dots = F.replace(F.upper(null_to_empty(district)), F.lit("."), F.lit(""))
    return strip(F.replace(without_dots, F.lit("-"), F.lit(" ")))


def resolve_district_alias(
    cleaned_name: Column, aliases: Aliases = DISTRICT_ALIASES
) -> Column:
    """Map a cleaned district name to its reporting unit, leaving it unchanged if no alias matches."""
    return _lookup_alias(cleaned_name, aliases, cleaned_name)


def _lookup_alias(cleaned_name: Column, aliases: Aliases, fallback: Column) -> Column:
    case_expr = None
    for substring, canonical_name in aliases:
        is_match = F.contains(cleaned_name, F.lit(substring))
        case_expr = (
            F.when(is_match, canonical_name)
            if case_expr is None
            else case_expr.when(is_match, canonical_name)
        )
    return fallback if case_expr is None else case_expr.otherwise(fallback)


def canonical_crime_type(crime_type: Column | str = "crime_type") -> Column:
    """Uppercase the crime type and trim whitespace."""
    return strip(F.upper(crime_type))


def has_district_name(district: Column | str = "district") -> Column:
    """Check whether the district name is neither null nor empty."""
    return null_to_empty(district) != ""


def is_subtotal(district: Column | str = "district") -> Column:
    """Check whether the row is a subtotal. Return null if the district is null."""
    return F.contains(F.upper(district), F.lit(SUBTOTAL_MARKER))


def is_detail(district: Column | str = "district") -> Column:
    """Check whether the row is a detail row: it has a district name and is not a subtotal."""
    return has_district_name(district) & ~is_subtotal(district)


def risk_key(
    state: Column | str = "state", district: Column | str = "district"
) -> Column:
    """Build the composite `state|district` key used in the risk file."""
    return F.concat_ws(KEY_SEPARATOR, state, district)


def split_risk_key(key: Column | str = "risk_key") -> tuple[Column, Column]:
    """Split a risk key into state and district. Any text after a second separator is discarded."""
    separator = F.lit(KEY_SEPARATOR)
    return F.split_part(key, separator, F.lit(1)), F.split_part(
        key, separator, F.lit(2)
    )


def is_risk_key(key: Column | str = "risk_key") -> Column:
    """Check whether the key contains the state/district separator."""
    return F.contains(null_to_empty(key), F.lit(KEY_SEPARATOR))
