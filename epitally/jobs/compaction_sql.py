"""DuckDB SQL that assigns each archived page to a tier."""

from epitally.sources.cells_sql import CURRENT_FIELDS_SQL

PAGE_TIERS_SQL = f"""
WITH in_force AS (
    SELECT page_id, count(DISTINCT position) AS records FROM ({CURRENT_FIELDS_SQL}) GROUP BY page_id
)
SELECT DISTINCT page_id, state, feed, fetched_at, page_offset,
    if(records > 0, 'live', 'history') AS tier, coalesce(records, 0) AS current_records,
    sha256(body) AS body_sha256
FROM feed_pages LEFT JOIN in_force USING (page_id)"""
