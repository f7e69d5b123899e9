"""Normalisation of names, categories and US states."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import as_column

# The fifty US states by postal code.
US_STATES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

# The postal codes that cleaning expands. NC is left out on purpose: existing reports list that
# spelling as a separate state, "Nc", and their figures have to stay comparable.
STATE_NAMES = {code: name for code, name in US_STATES.items() if code != "NC"}


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    text = as_column(text)
    return F.when(text != "", text)


def title_case(text: Column | str) -> Column:
    """Trim spaces, then capitalise the first letter and each one after a space."""
    return F.initcap(F.trim(text))


def single_spaced(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, r"\s+", " ")


def state_name(state: Column | str) -> Column:
    """Expand a postal code to its state name, ignoring case; title-case any other value."""
    return F.coalesce(translate(STATE_NAMES, F.upper(F.trim(state))), title_case(state))


def state_code(state: Column | str) -> Column:
    """Return the postal code for a full state name; null for any other text."""
    return translate(
        {name: code for code, name in STATE_NAMES.items()}, as_column(state)
    )


def translate(mapping: dict[str, str], key: Column) -> Column:
    """Look up a key in a small static map that Spark constant-folds; null if the key is missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string,string>"), key
    )
