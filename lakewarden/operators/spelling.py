"""Fuzzy matching of names against a catalogue without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, length, levenshtein

from lakewarden.operators.ranking import first_per_key


def fuzzy_match_names(
    names: DataFrame, catalogue: DataFrame, max_distance: int
) -> DataFrame:
    """Return (`name`, `matched_name`, `edit_distance`) for names matched within `max_distance`.

    Both inputs must have distinct values in `name`. Ties go to the catalogue name that sorts first.

    Two strings within edit distance d become equal after deleting at most d characters from each
    (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Joining on
    these deletion variants finds every match while only comparing names that share a variant.
    """
    exact_matches = names.join(catalogue, "name", "left_semi").selectExpr(
        "name", "name AS matched_name", "0 AS edit_distance"
    )
    variant_hash = explode(_deletion_variant_hashes("name", max_distance)).alias(
        "remainder"
    )
    # Skip names that are too long to match, as they would generate a huge number of variants.
    max_name_length = catalogue.agg(F.max(length("name"))).scalar()
    fuzzy_matches = (
        names.filter(length("name") <= max_name_length + max_distance)
        .join(catalogue, "name", "left_anti")
        .select("name", variant_hash)
        .join(
            catalogue.select(col("name").alias("matched_name"), variant_hash),
            "remainder",
        )
        .select(
            "name",
            "matched_name",
            levenshtein("name", "matched_name", max_distance).alias("edit_distance"),
        )
        .filter("edit_distance >= 0")
    )
    return exact_matches.unionByName(
        first_per_key(fuzzy_matches, ["name"], ["edit_distance", "matched_name"])
    )


def _deletion_variant_hashes(column_name: str, max_deletions: int) -> Column:
    variants_expr = f"array({column_name})"
    for _ in range(max_deletions):
        # Deleting past the end is a no-op, which keeps the original string among the variants.
        variants_expr = f"""array_distinct(flatten(transform({variants_expr}, s ->
            transform(sequence(0, length(s)), i -> concat(left(s, i), substring(s, i + 2))))))"""
    return expr(f"transform({variants_expr}, s -> xxhash64(s))")
