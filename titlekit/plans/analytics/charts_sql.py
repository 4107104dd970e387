"""DuckDB SQL equivalents of the unsampled queries in ``charts``."""

GENRE_ROI = """
SELECT id, unnest(string_split(genres, '|')) AS genre, revenue_musd / budget_musd AS roi
FROM film_catalog WHERE revenue_musd IS NOT NULL AND budget_musd <> 0
"""

GENRE_ROI_BOX_PLOTS = f"""
WITH film_returns AS ({GENRE_ROI}),
boxes AS (
    SELECT genre, quantile_cont(roi, 0.25) AS q1, quantile_cont(roi, 0.5) AS median_roi,
           quantile_cont(roi, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM film_returns GROUP BY genre
)
SELECT genre, count(*) AS value_count, q1, median_roi, q3,
       least(q1, min(roi) FILTER (roi >= low_fence)) AS whisker_low,
       greatest(q3, max(roi) FILTER (roi <= high_fence)) AS whisker_high,
       count(*) FILTER (roi < low_fence OR roi > high_fence) AS outlier_count
FROM film_returns JOIN boxes USING (genre) GROUP BY genre, q1, median_roi, q3
"""

BUDGET_REVENUE_BINS = """
WITH bins AS (SELECT k::INT AS bin, pow(2, k) AS lower_edge FROM range(-1074, 1024) powers(k))
SELECT b.bin AS budget_bin, r.bin AS revenue_bin, count(*) AS movie_count, avg(vote_average) AS mean_rating,
       avg(popularity) AS mean_popularity
FROM film_catalog
ASOF JOIN bins b ON budget_musd >= b.lower_edge
ASOF JOIN bins r ON revenue_musd >= r.lower_edge
GROUP BY ALL
"""


def _correlation_sql(chart: str, x: str, y: str) -> str:
    return f"""
    SELECT '{chart}' AS chart, count(*) AS movie_count,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS pearson,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x_rank, y_rank) END AS spearman,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
    FROM (
        SELECT {x}::DOUBLE AS x, {y}::DOUBLE AS y,
               rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
               rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
        FROM film_catalog WHERE x IS NOT NULL AND y IS NOT NULL
    )
    """


CHART_CORRELATIONS = f"""
{_correlation_sql("revenue_vs_budget", "budget_musd", "revenue_musd")}
UNION ALL
{_correlation_sql("popularity_vs_rating", "popularity", "vote_average")}
"""
