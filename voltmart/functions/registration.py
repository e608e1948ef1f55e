"""Business rules for classifying and labelling registration attributes."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    get,
    lit,
    lower,
    map_from_arrays,
    nullifzero,
    substring_index,
    trim,
    try_add,
    try_element_at,
    try_multiply,
    upper,
    when,
)

from voltmart.domain import (
    BEV,
    ELIGIBILITIES,
    ERAS,
    STATE_NAMES,
    UNKNOWN_UTILITY,
    VEHICLE_TYPES,
    Eras,
)
from voltmart.functions.expressions import ColumnOrName, as_column, first_match
from voltmart.functions.text import empty_to_null, fold, strip_white_space


def ev_type_key(type_text: ColumnOrName) -> Column:
    """Map a free-text vehicle type to its key, or null if unmatched."""
    text = as_column(type_text)
    lowercase_text = lower(text)
    # Nearly all rows use an official name, so check exact matches first to skip the case conversion.
    exact_matches = [
        (text == ev_type.full_name, ev_type.key) for ev_type in VEHICLE_TYPES
    ]
    return first_match(
        exact_matches
        + [
            (lowercase_text.contains(ev_type.marker), ev_type.key)
            for ev_type in VEHICLE_TYPES
        ]
    )


def is_battery(type_text: ColumnOrName) -> Column:
    return ev_type_key(type_text).eqNullSafe(BEV.key)


def ev_type_name(type_key: ColumnOrName) -> Column:
    return get(
        lit([ev_type.full_name for ev_type in VEHICLE_TYPES]), as_column(type_key) - 1
    )


def ev_type_code(type_key: ColumnOrName) -> Column:
    return get(
        lit([ev_type.code for ev_type in VEHICLE_TYPES]), as_column(type_key) - 1
    )


def cafv_key(eligibility_text: ColumnOrName) -> Column:
    """Map an eligibility phrase to its status key (case-insensitive), or null if unmatched."""
    text = as_column(eligibility_text)
    normalised_text = fold(text)
    exact_matches = [(text == status.phrase, status.key) for status in ELIGIBILITIES]
    return first_match(
        exact_matches
        + [
            (normalised_text == status.phrase.upper(), status.key)
            for status in ELIGIBILITIES
        ]
    )


def known_range(miles: ColumnOrName = "electric_range") -> Column:
    """Return the range if positive, otherwise null. A range of 0 means it was not researched."""
    miles = as_column(miles)
    return when(miles > 0, miles)


def date_key(model_year: ColumnOrName) -> Column:
    """Return January 1 of the model year as a YYYYMMDD integer, or null on overflow."""
    return try_add(try_multiply(model_year, lit(10000)), lit(101))


def decade(model_year: ColumnOrName) -> Column:
    """Return the model year's decade label, e.g. '2010s' for 2019."""
    year = as_column(model_year)
    return concat((year - year % 10).cast("string"), lit("s"))


def is_in_eras(model_year: ColumnOrName, eras: Eras = ERAS) -> Column:
    """Check whether the year falls within any era, using a range predicate to allow Parquet data skipping."""
    year = as_column(model_year)
    in_range = year.between(eras[0].first_year, eras[-1].last_year)
    gap_years = [
        gap
        for earlier, later in pairwise(eras)
        for gap in range(earlier.last_year + 1, later.first_year)
    ]
    return in_range & ~year.isin(gap_years) if gap_years else in_range


def era_label(model_year: ColumnOrName, eras: Eras = ERAS) -> Column:
    year = as_column(model_year)
    return first_match(
        (year.between(era.first_year, era.last_year), era.label) for era in eras
    )


def era_position(label: ColumnOrName, eras: Eras = ERAS) -> Column:
    """Return the era's 1-based chronological position, or null for an unknown label."""
    position = array_position(lit([era.label for era in eras]), as_column(label))
    return nullifzero(position).cast("int")


def state_label(state: ColumnOrName) -> Column:
    """Map a state code to its full name (case-insensitive), falling back to the original code."""
    names_by_code = map_from_arrays(
        lit(list(STATE_NAMES)), lit(list(STATE_NAMES.values()))
    )
    return coalesce(try_element_at(names_by_code, upper(state)), state)


def extract_provider_name(entry: ColumnOrName) -> Column:
    """Return the trimmed provider name before the first comma, dropping suffixes such as ', INC'."""
    return strip_white_space(substring_index(entry, ",", 1))


def first_provider(provider_list: ColumnOrName) -> Column:
    """Return the first provider in a pipe-delimited list, or an empty string if the list starts with a pipe."""
    return extract_provider_name(substring_index(provider_list, "|", 1))


def utility_or_unknown(provider: ColumnOrName) -> Column:
    return coalesce(empty_to_null(trim(provider)), lit(UNKNOWN_UTILITY))
