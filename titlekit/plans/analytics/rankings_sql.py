"""DuckDB SQL equivalents of the queries in ``rankings``."""

from titlekit.functions.names_sql import FILM_GENRES

_PROFIT = "revenue_musd - budget_musd"
_ROI = "revenue_musd / budget_musd"
_FUNDED = "budget_musd >= 10"
_RATED = "vote_count >= 10"


def _top_ten_sql(name: str, measure: str, eligible: str = "true") -> str:
    order_by = f"{measure} {'ASC NULLS FIRST' if name.startswith('lowest') else 'DESC NULLS LAST'}"
    return f"""
    (SELECT '{name}' AS list_name, id, title, genres, ({measure})::DOUBLE AS value,
            dense_rank() OVER (ORDER BY {order_by})::INT AS rank
     FROM film_catalog WHERE {eligible} ORDER BY {order_by}, id LIMIT 10)
    """


BEST_AND_WORST_LISTS = "UNION ALL".join(
    [
        _top_ten_sql("highest_revenue", "revenue_musd"),
        _top_ten_sql("highest_budget", "budget_musd"),
        _top_ten_sql("highest_profit", _PROFIT),
        _top_ten_sql("lowest_profit", _PROFIT),
        _top_ten_sql("highest_roi", _ROI, _FUNDED),
        _top_ten_sql("lowest_roi", _ROI, _FUNDED),
        _top_ten_sql("most_voted", "vote_count"),
        _top_ten_sql("highest_rated", "vote_average", _RATED),
        _top_ten_sql("lowest_rated", "vote_average", _RATED),
        _top_ten_sql("most_popular", "popularity"),
    ]
)

WORST_NON_NULL_LISTS = "UNION ALL".join(
    [
        _top_ten_sql("lowest_profit", _PROFIT, f"{_PROFIT} IS NOT NULL"),
        _top_ten_sql("lowest_roi", _ROI, f"{_FUNDED} AND revenue_musd IS NOT NULL"),
        _top_ten_sql(
            "lowest_rated", "vote_average", f"{_RATED} AND vote_average IS NOT NULL"
        ),
    ]
)

PROFIT_AND_ROI = f"""
SELECT id, title, budget_musd, revenue_musd, {_PROFIT} AS profit, CASE WHEN budget_musd > 0 THEN {_ROI} END AS roi
FROM film_catalog
"""

GLOBAL_RANKS = """
SELECT id, title, revenue_musd, vote_average,
       dense_rank() OVER (ORDER BY revenue_musd DESC NULLS LAST)::INT AS revenue_rank,
       dense_rank() OVER (ORDER BY vote_average ASC NULLS FIRST)::INT AS low_rating_rank
FROM film_catalog
"""

LANGUAGE_RANKS = """
SELECT id, title, original_language, popularity,
       dense_rank() OVER (PARTITION BY original_language ORDER BY popularity DESC NULLS LAST)::INT AS rank
FROM film_catalog
"""

BEST_WEIGHTED_RATINGS = """
WITH scored AS (
    SELECT id, title, vote_count, vote_average,
           (vote_count * vote_average::DOUBLE + 10 * avg(vote_average) OVER ()) / (vote_count::DOUBLE + 10)
               AS weighted_rating
    FROM film_catalog WHERE vote_average IS NOT NULL AND vote_count > 0
)
SELECT *, dense_rank() OVER (ORDER BY weighted_rating DESC)::INT AS rank
FROM scored ORDER BY weighted_rating DESC, id LIMIT 10
"""

MOST_PROFITABLE_BY_GENRE_DECADE = f"""
SELECT genre, (year(release_date) // 10 * 10)::INT AS decade, id, title, {_PROFIT} AS profit,
       dense_rank() OVER (PARTITION BY genre, decade ORDER BY profit DESC)::INT AS rank
FROM {FILM_GENRES}
WHERE release_date IS NOT NULL AND profit IS NOT NULL
QUALIFY rank <= 10
"""
