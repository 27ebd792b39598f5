"""Detect spelling variants and typos that split a street's address count across several names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from kerbstone.functions.tags import STREET_KEY, get_tag_values
from kerbstone.functions.text import normalise_unicode_name
from kerbstone.operators.aggregates import argmax, count_by
from kerbstone.operators.edit_distance import find_max_weight_neighbour
from kerbstone.operators.elements import get_latest_elements
from kerbstone.operators.joins import skew_safe_join
from kerbstone.workspace import materialize

# A name is treated as a typo of another that is at edit distance 1 and at least this many times as frequent.
TYPO_RATIO = 5


def street_counts(elements: DataFrame) -> DataFrame:
    """Return `(street, n)`, the count of each exact, non-null `addr:street` value in the current elements."""
    streets = get_latest_elements(
        elements, get_tag_values(STREET_KEY).alias("streets")
    ).select(explode("streets").alias("street"))
    return count_by(streets.dropna(), "street")


def street_name_variants(elements: DataFrame) -> DataFrame:
    """Return each street name spelling with its canonical form and any likely typo correction.

    Spellings that differ only in case, whitespace or Unicode form share a normalised name, `folded`.
    `folded_n` is their total tag count and `canonical` is the most frequent of them. `likely_meant`
    is the suggested normalised name if this one looks like a typo, and null otherwise.
    """
    spellings = materialize(
        street_counts(elements).withColumn(
            "folded", normalise_unicode_name(col("street"))
        ),
        "spellings",
    )
    normalised_names = spellings.groupBy("folded").agg(
        F.sum("n").alias("folded_n"), argmax("street", "n").alias("canonical")
    )
    names_with_neighbours = normalised_names.join(
        find_max_weight_neighbour(normalised_names, "folded", "folded_n"), "folded"
    )
    suggested_name = when(
        col("neighbour_weight") >= TYPO_RATIO * col("folded_n"), col("neighbour")
    )
    return skew_safe_join(spellings, names_with_neighbours, "folded").select(
        "street",
        "n",
        "folded",
        "folded_n",
        "canonical",
        suggested_name.alias("likely_meant"),
    )
