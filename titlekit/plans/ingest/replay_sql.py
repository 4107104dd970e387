"""DuckDB SQL equivalents of ``replay``, which ignore missing nullable keys instead of filling them."""

from titlekit.plans.catalog.curate_sql import CURATION_STEPS
from titlekit.plans.ingest.payloads_sql import (
    PAYLOAD_BODIES,
    REBUILT_CATALOG,
    validation_steps,
)

_LENIENT_STEPS = f"""
{PAYLOAD_BODIES},
{validation_steps(rejects="NOT (problem = 'missing' AND nullable)")},
{CURATION_STEPS}
"""

CATALOG_AFTER_REPLAY = f"WITH RECURSIVE {_LENIENT_STEPS} SELECT * FROM curated"

REPLAY_OUTCOMES = f"""
WITH RECURSIVE {_LENIENT_STEPS},
first_catalog AS (SELECT id, true AS was_listed FROM ({REBUILT_CATALOG}))
SELECT doc_id AS payload_id, id,
       CASE WHEN id IS NULL THEN 'still_rejected'
            WHEN fate = 'superseded' THEN fate
            WHEN fate = 'kept' THEN if(was_listed, 'replaced', 'inserted')
            ELSE if(was_listed, 'removed', 'gated') END AS outcome
FROM (SELECT DISTINCT doc_id FROM faults) LEFT JOIN audited ON fetch_id = doc_id LEFT JOIN first_catalog USING (id)
"""
