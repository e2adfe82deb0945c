"""Normalize headers and display names into keys, and format keys as labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    create_map,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

from epitally.functions.core import ColumnOrName, bind_once


def clean_name(header: ColumnOrName) -> Column:
    """Convert a header to snake case: ``O'Hara-Bay`` -> ``ohara_bay``, ``1_2_21`` -> ``x1_2_21``."""
    normalized = replace(lower(header), lit("'"))
    snake_case = btrim(regexp_replace(normalized, "[^a-z0-9]+", "_"), lit("_"))
    return regexp_replace(snake_case, "^(?=[0-9])", "x")


def clean_names(headers: ColumnOrName) -> Column:
    """Clean an array of headers, suffixing duplicates with ``_2``, ``_3`` and so on."""
    return bind_once(transform(headers, clean_name), _suffix_duplicate_names)


def _suffix_duplicate_names(names: Column) -> Column:
    """Suffix duplicate names with their occurrence number.

    Sorting finds the duplicates first, so only those are counted, even in very wide records.
    """

    def find_duplicates(sorted_names: Column) -> Column:
        return F.filter(
            sorted_names, lambda name, index: name == get(sorted_names, index + 1)
        )

    def add_suffixes(duplicates: Column) -> Column:
        def suffix_if_duplicate(name: Column, index: Column) -> Column:
            prior_count = index - size(array_remove(F.slice(names, 1, index), name))
            is_duplicate = array_contains(duplicates, name) & (prior_count > 0)
            return when(is_duplicate, concat_ws("_", name, prior_count + 1)).otherwise(
                name
            )

        return transform(names, suffix_if_duplicate)

    return bind_once(bind_once(sort_array(names), find_duplicates), add_suffixes)


def slugify(name: ColumnOrName) -> Column:
    """Slugify a place name, preserving hyphens and accents: ``St. Anne's`` -> ``st_annes``."""
    return translate(lower(name), " .'", "_")


def age_band_label(name: ColumnOrName) -> Column:
    """Format an age column name as a label: ``age_0_to_9`` -> ``0-9``, ``age_80plus`` -> ``80+``."""
    band = substr(name, lit(len("age_") + 1))
    return replace(replace(band, lit("_to_"), lit("-")), lit("plus"), lit("+"))


def recode(value: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map values to their labels, leaving unmapped values unchanged."""
    label_map = create_map(*[lit(text) for pair in labels.items() for text in pair])
    return coalesce(try_element_at(label_map, value), value)
