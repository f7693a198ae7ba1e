"""Value mapping, categorical encoding and conditional labelling."""

from __future__ import annotations

import zlib
from collections.abc import Hashable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, crc32, create_map, lit, try_element_at, when

from tabulark.functions.columns import ColumnOrName, column, literal_array

_ENTRIES_PER_MAP = 4


def first_matching_case(
    cases: Mapping[Hashable, Column], otherwise: object = None
) -> Column:
    """Return the first key whose condition is true, or ``otherwise`` if none is."""
    branches = [when(condition, key) for key, condition in cases.items()]
    return coalesce(*branches, lit(otherwise))


def encode(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the value in a small mapping, returning null if it is not found."""
    literals = [lit(item) for pair in mapping.items() for item in pair]
    return (
        try_element_at(create_map(*literals), column(value)) if mapping else lit(None)
    )


def lookup_text(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a string in a mapping of any size, returning null if it is not found.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(mapping) // _ENTRIES_PER_MAP + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket = (crc32(column(text).cast("binary")) % len(buckets)).cast("int")
    return try_element_at(
        literal_array(buckets, "map<string, string>")[bucket], column(text)
    )


def replace_values(value: ColumnOrName, replacements: Mapping) -> Column:
    """Replace values on exact match, for example to fix misspellings or remap merged ids."""
    return coalesce(encode(value, replacements), column(value))


def indicator(value: ColumnOrName, level: object = "yes") -> Column:
    """Return 1 if the value equals ``level`` and 0 otherwise, using null-safe equality."""
    return column(value).eqNullSafe(level).cast("int")


def one_hot(levels: Iterable[Sequence[str]]) -> list[Column]:
    """Return a ``<column>_<level>`` indicator column for each ``(column, level)`` pair.

    Spark column names are case-insensitive, so ``_`` is appended until a name is unique ignoring case.
    """
    indicators, used_names = [], set()
    for name, level in levels:
        output_name = f"{name}_{level}"
        while output_name.upper().lower() in used_names:
            output_name += "_"
        used_names.add(output_name.upper().lower())
        indicators.append(indicator(name, level).alias(output_name))
    return indicators
