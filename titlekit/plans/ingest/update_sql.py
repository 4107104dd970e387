"""DuckDB SQL equivalent of ``update``."""

from titlekit.plans.catalog.curate_sql import CURATION_STEPS
from titlekit.plans.ingest.load_sql import LOAD_STEPS

CATALOG_AFTER_ALL_LOADS = f"""
WITH RECURSIVE {LOAD_STEPS}, {CURATION_STEPS}
SELECT * FROM film_catalog ANTI JOIN records USING (id)
UNION ALL
SELECT * FROM curated
"""
