"""DuckDB reference SQL for the correction jobs, over views named after the input tables."""

from quotemill.plans.features_sql import PREPARE_FEATURES, labelled
from quotemill.plans.ingestion_sql import CLOSES_FROM_PRICE_FILES
from quotemill.plans.prices_sql import (
    CURRENT_BARS,
    CURRENT_CLOSES,
    IN_STUDY_PERIOD,
    fill_gaps_sql,
)

MERGE_BAR_CORRECTIONS = f"""
WITH applied AS (
    SELECT * FROM bar_corrections
    WHERE trade_date IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY correction_id DESC) = 1
)
SELECT symbol, trade_date, if(isfinite(close_px), close_px, NULL) AS close_px, correction_id
FROM applied WHERE change_kind = 'upsert'
UNION ALL
SELECT *, NULL FROM ({CURRENT_CLOSES}) ANTI JOIN applied USING (symbol, trade_date)
"""

_REFRESHED_FEATURES = labelled(
    fill_gaps_sql(f"SELECT * FROM ({MERGE_BAR_CORRECTIONS}) WHERE {IN_STUDY_PERIOD}")
)

REFRESH_FEATURES = f"""
SELECT * EXCLUDE (old), max(old) OVER (PARTITION BY symbol, trade_date) AS old_target_class
FROM (
    SELECT * FROM ({_REFRESHED_FEATURES})
    UNION ALL BY NAME SELECT symbol, trade_date, target_class AS old FROM ({PREPARE_FEATURES})
)
QUALIFY old IS NULL
"""

_IMPORTED_CLOSES = f"""
SELECT symbol, trade_date,
       CASE WHEN bar_id IS NULL THEN 'added'
            WHEN f.close_px IS NULL THEN 'kept'
            WHEN NOT coalesce(isfinite(b.close_px), false) THEN 'filled'
            WHEN b.received_at < f.received_at AND b.close_px <> f.close_px THEN 'restated'
            ELSE 'kept' END AS import_effect,
       CASE WHEN import_effect <> 'kept' THEN f.close_px
            WHEN isfinite(b.close_px) THEN b.close_px END AS close_px,
       if(import_effect = 'kept', NULL, f.file_id) AS file_id
FROM ({CURRENT_BARS}) b
FULL JOIN (FROM ({CLOSES_FROM_PRICE_FILES}) JOIN price_files USING (file_id, symbol)) f
USING (symbol, trade_date)
"""

FEED_STUDY_FROM_FILES = f"""
WITH imported AS MATERIALIZED ({_IMPORTED_CLOSES}),
features AS MATERIALIZED ({labelled(fill_gaps_sql(f"FROM imported WHERE {IN_STUDY_PERIOD}"))})
SELECT symbol, trade_date, imported.close_px, import_effect, file_id,
       features.* EXCLUDE (symbol, trade_date, close_px)
FROM imported LEFT JOIN features USING (symbol, trade_date)
"""
