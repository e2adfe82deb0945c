"""DuckDB SQL for the row-level hospital reports."""

from epitally.plans.occupancy_sql import BED_METRICS_SQL

LATEST_ROWS_SQL = """
SELECT * FROM hospital_weeks WHERE state IS NOT NULL
QUALIFY collection_week = max(collection_week) OVER (PARTITION BY state)"""

FLAGGED_ROWS_SQL = f"""
SELECT * FROM (
    SELECT hospital_pk, collection_week, state, fips_code,
        collection_week IS NULL AS no_week,
        NOT EXISTS (
            SELECT 1 FROM county_codes c WHERE c.state = h.state AND c.fips = h.fips_code
        ) AS unknown_county,
        (inpatient_beds IS NULL) <> (inpatient_beds_occupied IS NULL) AS half_inpatient,
        (icu_beds IS NULL) <> (icu_beds_occupied IS NULL) AS half_icu,
        coalesce(inpatient_beds < 0 OR inpatient_beds_occupied < 0
                 OR icu_beds < 0 OR icu_beds_occupied < 0, false) AS negative,
        coalesce(inpatient_beds_occupied > inpatient_beds
                 OR icu_beds_occupied > icu_beds, false) AS over_capacity,
        count(collection_week) OVER (PARTITION BY hospital_pk, collection_week) > 1 AS repeated
    FROM ({BED_METRICS_SQL}) AS h
)
WHERE no_week OR unknown_county OR half_inpatient OR half_icu OR negative OR over_capacity
   OR repeated"""

NUMBERED_ROWS_SQL = f"""
SELECT row_number() OVER (
        ORDER BY collection_week NULLS LAST, fips_code NULLS LAST, inpatient_beds DESC NULLS LAST,
            hospital_pk
    ) AS line_no,
    collection_week, fips_code, inpatient_beds, hospital_pk
FROM ({BED_METRICS_SQL})"""

REPORTING_GAPS_SQL = """
WITH reports AS (
    SELECT DISTINCT state, hospital_pk, collection_week AS week, true AS reported
    FROM hospital_weeks WHERE state IS NOT NULL AND collection_week IS NOT NULL
), grid AS (
    SELECT *,
        count(reported) OVER (PARTITION BY state, hospital_pk ORDER BY week) AS reports_so_far,
        max(week) OVER (PARTITION BY state) AS last_week
    FROM (SELECT DISTINCT state, hospital_pk FROM reports)
    JOIN (SELECT DISTINCT state, week FROM reports) USING (state)
    LEFT JOIN reports USING (state, hospital_pk, week)
)
SELECT state, hospital_pk, min(week) AS gap_start, max(week) AS gap_end,
    CAST(count(*) AS INTEGER) AS weeks_missed, bool_or(week = last_week) AS ongoing
FROM grid WHERE reported IS NULL AND reports_so_far > 0
GROUP BY state, hospital_pk, reports_so_far"""
