"""Measures, dimensions and shared aggregates for the film catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_TOTALS = {
    "movie_count": "count(*)",
    "total_budget": "sum(budget_musd)",
    "mean_budget": "avg(budget_musd)",
    "total_revenue": "sum(revenue_musd)",
    "mean_revenue": "avg(revenue_musd)",
    "mean_rating": "avg(vote_average)",
    "mean_popularity": "avg(popularity)",
    "mean_runtime": "avg(runtime)",
}


def totals(*names: str) -> list[Column]:
    """Return standard film aggregates by name. Sums and means ignore nulls and are null if no values remain."""
    return [expr(f"{_TOTALS[name]} AS {name}") for name in names]


def profit() -> Column:
    """Return revenue minus budget, in millions."""
    return expr("revenue_musd - budget_musd")


def roi() -> Column:
    """Return revenue divided by budget, or null unless the budget is positive."""
    return expr("if(budget_musd > 0, revenue_musd / budget_musd, NULL)")


def decade() -> Column:
    """Return the first year of the release decade."""
    return expr("year(release_date) - pmod(year(release_date), 10)")


def is_franchise() -> Column:
    """Return 1 if the film belongs to a collection, otherwise 0."""
    return expr("int(belongs_to_collection IS NOT NULL)")


def segment_label(franchise_flag: Column) -> Column:
    """Map the franchise flag to 'Franchise' or 'Standalone'."""
    return when(franchise_flag == 1, "Franchise").otherwise("Standalone")


def log2_bin(column: str) -> Column:
    """Return the integer k such that 2^k <= value < 2^(k+1), for a positive value.

    Floating-point error in log2 can give the wrong bin near a power of two, so the value is compared
    directly with the nearest power.
    """
    nearest_exponent = f"rint(log2({column}))"
    return expr(
        f"int({nearest_exponent}) - int({column} < power(2, {nearest_exponent}))"
    )
