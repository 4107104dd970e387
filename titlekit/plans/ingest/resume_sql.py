"""DuckDB SQL equivalent of ``resume``."""

from titlekit.plans.ingest.fetch_sql import LEDGER_STEPS

LEDGER_AFTER_TWO_SESSIONS = f"""
WITH {LEDGER_STEPS}
SELECT request_id, film_id, outcome, CASE WHEN requested_at < TIMESTAMP '2025-03-31' THEN 1 ELSE 2 END AS session_no
FROM ledger
"""
