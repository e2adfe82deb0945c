"""DuckDB reference SQL that fully recomputes the incrementally maintained tables."""

from epitally.plans.county_sql import COUNTY_CASES_SQL
from epitally.plans.occupancy_sql import WEEKLY_OCCUPANCY_SQL
from epitally.sources.cells_sql import UTC_DAY_SQL

MERGED_HOSPITAL_ROWS_SQL = """
WITH winners AS (
    SELECT * FROM hospital_updates WHERE collection_week IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hospital_pk, collection_week ORDER BY received_at DESC, update_id DESC
    ) = 1
)
SELECT *, 'kept' AS action
FROM hospital_weeks ANTI JOIN winners USING (hospital_pk, collection_week)
UNION ALL BY NAME
SELECT *, 'replaced' AS action
FROM winners SEMI JOIN hospital_weeks USING (hospital_pk, collection_week)
UNION ALL BY NAME
SELECT *, 'inserted' AS action
FROM winners ANTI JOIN hospital_weeks USING (hospital_pk, collection_week)"""

MERGED_BED_FIGURES_SQL = f"""
SELECT hospital_pk, collection_week, state, fips_code,
    all_adult_hospital_inpatient_beds_7_day_avg AS inpatient_beds,
    all_adult_hospital_inpatient_bed_occupied_7_day_avg AS inpatient_beds_occupied,
    total_staffed_adult_icu_beds_7_day_avg AS icu_beds,
    staffed_adult_icu_bed_occupancy_7_day_avg AS icu_beds_occupied, update_id, action
FROM ({MERGED_HOSPITAL_ROWS_SQL})"""

UPDATED_OCCUPANCY_SQL = f"""
WITH merged AS ({MERGED_HOSPITAL_ROWS_SQL})
SELECT fresh.*, stored.fips IS NULL AS is_new
FROM (WITH hospital_weeks AS (FROM merged) FROM ({WEEKLY_OCCUPANCY_SQL})) AS fresh
LEFT JOIN ({WEEKLY_OCCUPANCY_SQL}) AS stored USING (state, county, collection_week)"""

UPDATED_COUNTY_CASES_SQL = f"""
WITH earlier AS (
    SELECT * FROM feed_pages
    WHERE {UTC_DAY_SQL.format("fetched_at")}
        < (SELECT {UTC_DAY_SQL.format("max(fetched_at)")} FROM feed_pages)
)
SELECT fresh.*,
    CASE WHEN stored.cases IS NULL THEN 'inserted'
         WHEN fresh.cases <> stored.cases OR fresh.new_cases IS DISTINCT FROM stored.new_cases
           OR fresh.new_cases_avg IS DISTINCT FROM stored.new_cases_avg THEN 'updated'
         ELSE 'unchanged' END AS change
FROM ({COUNTY_CASES_SQL}) AS fresh
LEFT JOIN (WITH feed_pages AS (FROM earlier) FROM ({COUNTY_CASES_SQL})) AS stored
    USING (state, county, date)"""
