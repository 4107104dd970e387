"""DuckDB SQL batch equivalents of the streaming jobs in ``films``."""

from titlekit.plans.analytics.league_tables_sql import franchise_totals_sql
from titlekit.plans.catalog.curate_sql import CURATED_CATALOG, LATEST_RECORDS
from titlekit.plans.ingest.payloads_sql import REBUILT_CATALOG

CURRENT_CATALOG = REBUILT_CATALOG

CURRENT_FRANCHISE_TOTALS = franchise_totals_sql(f"({CURATED_CATALOG})")

CURRENT_MOST_POPULAR = f"""
SELECT id, title, popularity::DOUBLE AS popularity, fetched_at,
       dense_rank() OVER (ORDER BY popularity DESC)::INT AS rank
FROM ({LATEST_RECORDS})
WHERE status = 'Released' AND title IS NOT NULL AND popularity IS NOT NULL
ORDER BY popularity DESC, id LIMIT 10
"""
