"""Test every batch job expressible in SQL against its DuckDB reference query on the same tables."""

import pytest

from tests.compare import assert_matches_sql
from titlekit.plans.analytics import (
    careers,
    careers_sql,
    charts,
    charts_sql,
    league_tables,
    league_tables_sql,
    rankings,
    rankings_sql,
    reports,
    reports_sql,
    search,
    search_sql,
    sketches,
    sketches_sql,
    trends,
    trends_sql,
)
from titlekit.plans.catalog import (
    curate,
    curate_sql,
    dimensions,
    dimensions_sql,
    history,
    history_sql,
    merge,
    merge_sql,
    people,
    people_sql,
    quality,
    quality_sql,
    records,
    records_sql,
    year_folders,
    year_folders_sql,
)
from titlekit.plans.ingest import (
    fetch,
    fetch_sql,
    load,
    load_sql,
    payloads,
    payloads_sql,
    replay,
    replay_sql,
    resume,
    resume_sql,
    update,
    update_sql,
)
from titlekit.plans.network import collaborations, collaborations_sql, reach, reach_sql

SQL = {
    load.ingest_to_catalog: load_sql.INGESTED_CATALOG,
    load.load_raw_films: load_sql.LOADED_RECORDS,
    update.fetch_and_merge: update_sql.CATALOG_AFTER_ALL_LOADS,
    replay.replay_quarantine: replay_sql.REPLAY_OUTCOMES,
    load.load_report: load_sql.OUTCOMES_PER_RUN,
    load.refetch_backlog: load_sql.NEVER_LOADED_FILMS,
    resume.resume_stopped_fetch: resume_sql.LEDGER_AFTER_TWO_SESSIONS,
    fetch.fetch_ledger: fetch_sql.REQUEST_OUTCOMES,
    fetch.fetch_retry_waits: fetch_sql.FAILED_ATTEMPTS,
    fetch.backoff_by_run: fetch_sql.BACKOFF_PER_RUN,
    fetch.request_rate_peaks: fetch_sql.PEAK_CALL_RATES,
    payloads.validate_payloads: payloads_sql.VALIDATION_RESULTS,
    payloads.reject_reasons: payloads_sql.VALIDATION_ERRORS,
    payloads.parse_payloads: payloads_sql.TYPED_RECORDS,
    payloads.undeclared_keys: payloads_sql.UNDECLARED_KEYS,
    payloads.fault_hotspots: payloads_sql.RULE_VIOLATIONS,
    payloads.held_back_films: payloads_sql.STALE_FILMS,
    payloads.redirected_ids: payloads_sql.REDIRECTS,
    payloads.payloads_to_top_revenue: payloads_sql.REBUILT_TOP_REVENUE,
    curate.curate_catalog: curate_sql.CURATED_CATALOG,
    records.flatten_nested_fields: records_sql.FLATTENED_NAMES,
    records.extract_credits: records_sql.CREDIT_SUMMARIES,
    records.cast_ids_and_dates: records_sql.CAST_VALUES,
    records.clean_invalid_values: records_sql.CLEANED_VALUES,
    curate.dedup_latest: curate_sql.LATEST_RECORDS,
    curate.row_gate_audit: curate_sql.QUALITY_CHECK_OUTCOMES,
    merge.catalog_upsert: merge_sql.MERGED_CATALOG,
    merge.catalog_changes: merge_sql.CHANGED_FILMS,
    merge.director_table_refresh: merge_sql.MERGED_DIRECTOR_TOTALS,
    year_folders.catalog_year_folders: year_folders_sql.YEAR_SUMMARIES,
    quality.catalog_column_profile: quality_sql.COLUMN_PROFILE,
    quality.duplicate_listings: quality_sql.DUPLICATE_LISTINGS,
    quality.name_variants: quality_sql.NAME_VARIANTS,
    quality.suspect_money: quality_sql.SUSPECT_AMOUNTS,
    history.film_version_history: history_sql.FILM_VERSIONS,
    history.popularity_movers: history_sql.DAILY_POPULARITY_GAINS,
    dimensions.film_dimension_tables: dimensions_sql.NAMED_LINKS,
    people.credits_table: people_sql.CURRENT_CREDITS,
    people.people_directory: people_sql.PEOPLE,
    people.all_credited_directors: people_sql.CREDITED_DIRECTOR_TOTALS,
    reports.analytics_report: reports_sql.REPORT_SUMMARY,
    reports.chart_feeds_export: reports_sql.FEED_SIZES,
    rankings.film_kpis: rankings_sql.PROFIT_AND_ROI,
    rankings.best_worst_films: rankings_sql.BEST_AND_WORST_LISTS,
    rankings.worst_known_films: rankings_sql.WORST_NON_NULL_LISTS,
    rankings.rank_global: rankings_sql.GLOBAL_RANKS,
    rankings.rank_within_language: rankings_sql.LANGUAGE_RANKS,
    rankings.weighted_rating_ranking: rankings_sql.BEST_WEIGHTED_RATINGS,
    rankings.top_films_by_genre_decade: rankings_sql.MOST_PROFITABLE_BY_GENRE_DECADE,
    search.search_genres_actor: search_sql.GENRES_AND_ACTOR_MATCHES,
    search.search_director_actor: search_sql.DIRECTOR_AND_ACTOR_MATCHES,
    search.saved_search_results: search_sql.SAVED_SEARCH_RESULTS,
    league_tables.top_franchises: league_tables_sql.FRANCHISE_TOTALS,
    league_tables.top_directors: league_tables_sql.DIRECTOR_TOTALS,
    league_tables.top_actors: league_tables_sql.ACTOR_TOTALS,
    league_tables.top_companies: league_tables_sql.COMPANY_TOTALS,
    league_tables.country_output: league_tables_sql.COUNTRY_TOTALS,
    trends.segment_means: trends_sql.SEGMENT_MEANS,
    trends.yearly_trends: trends_sql.YEARLY_TREND,
    trends.genre_year_trends: trends_sql.GENRE_TRENDS,
    trends.box_office_cube: trends_sql.DASHBOARD_CUBE,
    charts.roi_by_genre_rows: charts_sql.GENRE_ROI,
    charts.roi_by_genre_boxes: charts_sql.GENRE_ROI_BOX_PLOTS,
    charts.revenue_budget_density: charts_sql.BUDGET_REVENUE_BINS,
    charts.metric_correlations: charts_sql.CHART_CORRELATIONS,
    careers.franchise_sequel_trend: careers_sql.SEQUEL_STATS,
    careers.director_track_record: careers_sql.TRACK_RECORDS,
    sketches.frequent_actors_approx: sketches_sql.FREQUENT_ACTORS,
    collaborations.director_actor_pairs: collaborations_sql.RECURRING_COLLABORATIONS,
    collaborations.costar_pairs: collaborations_sql.RECURRING_COSTARS,
    collaborations.similar_cast_films: collaborations_sql.SIMILAR_CASTS,
    reach.costar_distance: reach_sql.DEGREES_OF_SEPARATION,
    reach.collaboration_components: reach_sql.CONNECTED_FILMS,
    reach.actor_influence: reach_sql.PAGERANK_SCORES,
}

ORDERED = (
    search.search_genres_actor,
    search.search_director_actor,
    trends.yearly_trends,
    payloads.fault_hotspots,
)

# Jobs that select a join strategy based on table size. The graph and overlap operators are tested separately.
SIZE_DEPENDENT = (
    merge.director_table_refresh,
    quality.duplicate_listings,
    quality.name_variants,
    people.people_directory,
    rankings.best_worst_films,
    rankings.top_films_by_genre_decade,
    search.saved_search_results,
    charts.roi_by_genre_boxes,
    careers.director_track_record,
)


@pytest.mark.parametrize("job", SQL)
def test_result_matches_sql(spark, small_tables, job):
    assert_matches_sql(
        job(spark, small_tables), SQL[job], small_tables, ordered=job in ORDERED
    )


@pytest.mark.parametrize("job", SIZE_DEPENDENT)
def test_result_matches_sql_when_tables_exceed_broadcast_threshold(
    spark, small_tables, as_if_huge, job
):
    assert_matches_sql(job(spark, small_tables), SQL[job], small_tables)
