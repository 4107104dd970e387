"""DuckDB SQL equivalents of the summaries returned by ``reports``."""

from titlekit.plans.analytics.charts_sql import GENRE_ROI
from titlekit.plans.analytics.league_tables_sql import DIRECTOR_TOTALS, FRANCHISE_TOTALS
from titlekit.plans.analytics.search_sql import GENRES_AND_ACTOR_MATCHES
from titlekit.plans.analytics.trends_sql import SEGMENT_MEANS, YEARLY_TREND


def _section_sql(
    name: str, source_sql: str, item_column: str, measure: str, limit: int
) -> str:
    return f"""
    (SELECT '{name}' AS section, row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {item_column})::INT AS position,
            {item_column}::TEXT AS item, ({measure})::DOUBLE AS value
     FROM ({source_sql}) QUALIFY position <= {limit})
    """


REPORT_SUMMARY = "UNION ALL".join(
    [
        _section_sql("highest_revenue", "FROM film_catalog", "id", "revenue_musd", 10),
        _section_sql(
            "highest_roi",
            "FROM film_catalog WHERE budget_musd >= 10",
            "id",
            "revenue_musd / budget_musd",
            10,
        ),
        _section_sql("search", GENRES_AND_ACTOR_MATCHES, "id", "vote_average", 20),
        _section_sql("segments", SEGMENT_MEANS, "type", "revenue", 20),
        _section_sql(
            "franchises", FRANCHISE_TOTALS, "belongs_to_collection", "total_revenue", 20
        ),
        _section_sql("directors", DIRECTOR_TOTALS, "director", "total_revenue", 20),
    ]
)

FEED_SIZES = f"""
SELECT 'revenue_vs_budget_points' AS feed, count(*) AS film_count, least(count(*), 5000) AS row_count
FROM film_catalog WHERE budget_musd + revenue_musd + popularity + vote_average IS NOT NULL
UNION ALL
SELECT 'popularity_vs_rating_points', count(*), least(count(*), 5000)
FROM film_catalog WHERE popularity + vote_average + vote_count IS NOT NULL
UNION ALL
SELECT 'roi_by_genre_boxes', count(DISTINCT id), count(DISTINCT genre) FROM ({GENRE_ROI})
UNION ALL
SELECT 'yearly_trends', (SELECT count(*) FROM film_catalog), count(*) FROM ({YEARLY_TREND})
UNION ALL
SELECT 'segment_means', (SELECT count(*) FROM film_catalog), count(*) FROM ({SEGMENT_MEANS})
"""
