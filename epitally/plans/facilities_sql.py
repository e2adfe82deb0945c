"""DuckDB SQL for the facility tables, using an explicit date spine for the daily totals."""

from epitally.plans.county_sql import COUNTY_DEATHS_SQL

DEDUPLICATED_REPORTS_SQL = """
SELECT * FROM facility_reports WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY facility_id, report_date ORDER BY received_at DESC, report_id DESC
) = 1"""

LATEST_REPORTS_SQL = f"""
SELECT * FROM ({DEDUPLICATED_REPORTS_SQL})
QUALIFY report_date = max(report_date) OVER (PARTITION BY facility_id)"""

FACILITY_CASES_SQL = f"""
SELECT facility_id, facility, facility_type, state, fips,
    (SELECT min(county) FROM county_codes c WHERE c.state = r.state AND c.fips = r.fips) AS county,
    report_date, cases, deaths
FROM ({LATEST_REPORTS_SQL}) AS r"""

FACILITY_COUNTY_DAILY_SQL = f"""
WITH reports AS (
    SELECT *, report_date AS date FROM ({DEDUPLICATED_REPORTS_SQL})
    WHERE state IS NOT NULL AND fips IS NOT NULL
), days AS (
    SELECT facility_id,
        CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (
        SELECT facility_id, min(date) AS first_day, max(max(date)) OVER () AS last_day
        FROM reports GROUP BY facility_id
    )
), filled AS (
    SELECT date, last_value(COLUMNS(['state', 'fips', 'cases', 'deaths']) IGNORE NULLS)
        OVER (PARTITION BY facility_id ORDER BY date)
    FROM days LEFT JOIN reports USING (facility_id, date)
)
SELECT state, fips, date, count(*) AS facilities,
    CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases,
    CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths
FROM filled GROUP BY state, fips, date"""

FACILITY_DEATH_SHARE_SQL = f"""
WITH daily AS ({FACILITY_COUNTY_DAILY_SQL}), deaths AS (
    SELECT *, least(date, (SELECT max(date) FROM daily)) AS facility_date
    FROM ({COUNTY_DEATHS_SQL}) WHERE fips IS NOT NULL
)
SELECT d.state, d.county, d.fips, d.date, d.deaths, coalesce(f.facilities, 0) AS facilities,
    coalesce(f.deaths, 0) AS facility_deaths,
    facility_deaths / nullif(d.deaths, 0) AS facility_share
FROM deaths AS d
LEFT JOIN daily AS f ON f.state = d.state AND f.fips = d.fips AND f.date = d.facility_date"""
