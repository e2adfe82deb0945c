"""DuckDB SQL for hospital occupancy."""

from epitally.plans.geography_sql import COUNTIES_WITH_FIPS_SQL

BED_METRICS_SQL = """
SELECT *, nullif(nullif(COLUMNS('^raw_(.*)'), -999999), 'NaN'::DOUBLE) AS '\\1'
FROM (
    SELECT *, all_adult_hospital_inpatient_beds_7_day_avg AS raw_inpatient_beds,
        all_adult_hospital_inpatient_bed_occupied_7_day_avg AS raw_inpatient_beds_occupied,
        total_staffed_adult_icu_beds_7_day_avg AS raw_icu_beds,
        staffed_adult_icu_bed_occupancy_7_day_avg AS raw_icu_beds_occupied
    FROM hospital_weeks
)"""

VALID_REPORTS_SQL = f"""
SELECT *, fips_code AS fips FROM ({BED_METRICS_SQL})
WHERE collection_week IS NOT NULL
  AND (inpatient_beds IS NULL) = (inpatient_beds_occupied IS NULL)
  AND (icu_beds IS NULL) = (icu_beds_occupied IS NULL)"""

OCCUPANCY_AGGREGATES_SQL = """
coalesce(sum(r.inpatient_beds), 0) AS inpatient_beds,
coalesce(sum(r.inpatient_beds_occupied), 0) AS inpatient_beds_occupied,
sum(r.inpatient_beds_occupied) / nullif(sum(r.inpatient_beds), 0) AS inpatient_percent_occupied,
coalesce(sum(r.icu_beds), 0) AS icu_beds,
coalesce(sum(r.icu_beds_occupied), 0) AS icu_beds_occupied,
sum(r.icu_beds_occupied) / nullif(sum(r.icu_beds), 0) AS icu_percent_occupied"""

WEEKLY_OCCUPANCY_SQL = f"""
WITH pooled AS (
    SELECT state, fips, collection_week, {OCCUPANCY_AGGREGATES_SQL}
    FROM ({VALID_REPORTS_SQL}) AS r GROUP BY state, fips, collection_week
)
SELECT state, county, fips, collection_week, pooled.* EXCLUDE (state, fips, collection_week)
FROM ({COUNTIES_WITH_FIPS_SQL})
JOIN (SELECT DISTINCT state, collection_week FROM pooled) USING (state)
LEFT JOIN pooled USING (state, fips, collection_week)"""

LATEST_OCCUPANCY_SQL = f"""
SELECT * FROM ({WEEKLY_OCCUPANCY_SQL})
QUALIFY collection_week = max(collection_week) OVER (PARTITION BY state)"""

DAILY_OCCUPANCY_SQL = f"""
SELECT state, collection_week + unnest([0, 1, 2, 3, 4, 5, 6]) AS date, county, fips,
    collection_week, inpatient_percent_occupied, icu_percent_occupied
FROM ({WEEKLY_OCCUPANCY_SQL})"""

OCCUPANCY_ROLLUP_SQL = f"""
SELECT level, collection_week, if(level LIKE 'state%', r.state, 'all') AS state,
    if(level LIKE '%subtype', coalesce(r.hospital_subtype, 'unknown'), 'all') AS hospital_subtype,
    count(DISTINCT hospital_pk) AS hospitals, {OCCUPANCY_AGGREGATES_SQL}
FROM (
    SELECT *, unnest(['state_subtype', 'state', 'subtype', 'nation']) AS level
    FROM ({VALID_REPORTS_SQL}) WHERE state IS NOT NULL
) AS r
GROUP BY 1, 2, 3, 4"""
