"""DuckDB SQL for facility outbreaks and their overlap with county high-incidence spells."""

from epitally.plans.county_sql import COUNTY_CASES_SQL
from epitally.plans.trends_sql import HIGH_INCIDENCE_PERIODS_SQL

OUTBREAKS_SQL = """
WITH gaps AS (
    SELECT facility_id, report_date, max(cases) AS cases, max(deaths) AS deaths,
        report_date - lag(report_date) OVER (PARTITION BY facility_id ORDER BY report_date) AS gap
    FROM facility_reports WHERE report_date IS NOT NULL GROUP BY facility_id, report_date
), started AS (
    SELECT *, max(report_date) FILTER (gap IS NULL OR gap > 14)
        OVER (PARTITION BY facility_id ORDER BY report_date) AS start_date
    FROM gaps
)
SELECT facility_id, start_date, max(report_date) AS end_date,
    CAST(count(*) AS INTEGER) AS report_days, max(cases) AS peak_cases, max(deaths) AS peak_deaths
FROM started GROUP BY facility_id, start_date"""

_OUTBREAKS_WITH_COUNTY_SQL = f"""
SELECT facility_id, start_date AS outbreak_start, end_date AS outbreak_end, peak_cases, state, fips
FROM ({OUTBREAKS_SQL}) JOIN facility_reports USING (facility_id)
WHERE report_date BETWEEN start_date AND end_date AND state IS NOT NULL AND fips IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY facility_id, start_date
    ORDER BY report_date DESC, received_at DESC, report_id DESC
) = 1"""

_OUTBREAK_DAYS_SQL = f"""
SELECT *, outbreak_start + CAST(unnest(range(outbreak_end - outbreak_start + 1)) AS INTEGER) AS day
FROM ({_OUTBREAKS_WITH_COUNTY_SQL})"""

_SPELLS_WITH_FIPS_SQL = f"""
SELECT state, county, fips, start_date AS spell_start, end_date AS spell_end, peak_rate
FROM ({HIGH_INCIDENCE_PERIODS_SQL})
JOIN (SELECT DISTINCT state, county, fips FROM ({COUNTY_CASES_SQL})) USING (state, county)"""

OUTBREAK_SPELL_OVERLAPS_SQL = f"""
WITH placed AS ({_OUTBREAKS_WITH_COUNTY_SQL}), spells AS ({_SPELLS_WITH_FIPS_SQL})
SELECT facility_id, outbreak_start, outbreak_end, peak_cases, state, county, fips, spell_start,
    spell_end, peak_rate,
    CAST(least(outbreak_end, spell_end) - greatest(outbreak_start, spell_start) + 1 AS INTEGER)
        AS overlap_days,
    CAST(outbreak_start - spell_start AS INTEGER) AS lag_days
FROM placed JOIN spells USING (state, fips) WHERE overlap_days > 0"""

OUTBREAKS_OUTSIDE_SPELLS_SQL = f"""
WITH spells AS ({_SPELLS_WITH_FIPS_SQL}), outside AS (
    SELECT *, day - CAST(row_number() OVER (
        PARTITION BY facility_id, outbreak_start ORDER BY day) AS INTEGER) AS run
    FROM ({_OUTBREAK_DAYS_SQL}) AS own
    WHERE NOT EXISTS (
        FROM spells WHERE spells.state = own.state AND spells.fips = own.fips
            AND own.day BETWEEN spell_start AND spell_end)
)
SELECT facility_id, outbreak_start, outbreak_end, peak_cases, state, fips,
    min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM outside GROUP BY facility_id, outbreak_start, outbreak_end, peak_cases, state, fips, run"""

COUNTY_OUTBREAK_PERIODS_SQL = f"""
WITH days AS (
    SELECT state, fips, day, count(*) AS ongoing, count(*) FILTER (day = outbreak_start) AS begun,
        day - CAST(row_number() OVER (PARTITION BY state, fips ORDER BY day) AS INTEGER) AS run
    FROM ({_OUTBREAK_DAYS_SQL}) GROUP BY state, fips, day
)
SELECT state, fips, min(day) AS start_date, max(day) AS end_date,
    CAST(sum(begun) AS BIGINT) AS outbreaks, max(ongoing) AS peak_outbreaks,
    first(day ORDER BY ongoing DESC, day) AS peak_date
FROM days GROUP BY state, fips, run"""
