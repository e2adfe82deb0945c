"""The revision reports in DuckDB SQL."""

from epitally.plans.county_sql import COUNTY_CASES_SQL, INCREASE_SQL, WEEK_MEAN_SQL
from epitally.sources.cells_sql import DATED_FIELDS_SQL, UTC_DAY_SQL

REVISION_HISTORY_SQL = f"""
WITH readings AS (
    SELECT state, feed, name, date, fetched_at, value
    FROM ({DATED_FIELDS_SQL}) WHERE slot >= 0 AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY state, feed, name, date, fetched_at
        ORDER BY page_id DESC, position DESC, slot DESC
    ) = 1
), changes AS (
    SELECT * FROM readings
    WINDOW cell AS (PARTITION BY state, feed, name, date ORDER BY fetched_at)
    QUALIFY row_number() OVER cell = 1 OR value IS DISTINCT FROM lag(value) OVER cell
)
SELECT state, feed, name, date, CAST(row_number() OVER cell AS INTEGER) AS version, value,
    fetched_at AS valid_from, lead(fetched_at) OVER cell AS valid_to
FROM changes
WINDOW cell AS (PARTITION BY state, feed, name, date ORDER BY fetched_at)
QUALIFY count(*) OVER (PARTITION BY state, feed, name, date) > 1"""

CASES_AS_OF_SQL = f"""
WITH editions AS (
    SELECT * FROM ({DATED_FIELDS_SQL})
    JOIN (SELECT DISTINCT {UTC_DAY_SQL.format("fetched_at")} AS fetch_day FROM feed_pages)
        ON {UTC_DAY_SQL.format("fetched_at")} <= fetch_day
    WHERE feed = 'cases_by_county'
    QUALIFY rank() OVER (
        PARTITION BY fetch_day, state, position ORDER BY fetched_at DESC, page_id DESC
    ) = 1
), changes AS (
    SELECT fetch_day, state, name AS county, date, coalesce(amount, 0) AS cases_then,
        {INCREASE_SQL.format("coalesce(amount, 0)")} AS new_then
    FROM editions
    WHERE slot >= 0 AND (state, name) IN (
        SELECT (state, county) FROM county_codes JOIN county_population USING (county, fips)
    )
    WINDOW series AS (PARTITION BY fetch_day, state, name ORDER BY date)
), newest AS (
    SELECT * EXCLUDE (new_then), {WEEK_MEAN_SQL.format("new_then")} AS new_cases_avg_then
    FROM changes WINDOW series AS (PARTITION BY fetch_day, state, county ORDER BY date)
    QUALIFY lead(date) OVER series IS NULL
)
SELECT newest.*, cases AS cases_now, new_cases_avg AS new_cases_avg_now,
    cases - cases_then AS revision
FROM newest LEFT JOIN ({COUNTY_CASES_SQL}) USING (state, county, date)"""
