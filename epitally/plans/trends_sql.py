"""DuckDB SQL for the summary views, using their default thresholds."""

from epitally.plans.county_sql import (
    COUNTY_CASES_SQL,
    COUNTY_DAILY_SQL,
    COUNTY_WINDOW_SQL,
)
from epitally.plans.zips_sql import ZIP_DAILY_SQL
from epitally.sources.cells_sql import WEEK_START_SQL

# Template for ``format``: ``panel`` is the source query and ``place`` lists its location columns.
RECENT_AND_PRIOR_SQL = """
SELECT {place},
    CAST(sum(new_cases) FILTER (last_date - date <= 13) AS BIGINT) AS recent_cases,
    CAST(sum(new_cases) FILTER (last_date - date BETWEEN 14 AND 27) AS BIGINT) AS prior_cases,
    recent_cases - prior_cases AS change, change / nullif(prior_cases, 0) AS change_ratio
FROM (SELECT *, max(date) OVER (PARTITION BY state) AS last_date FROM ({panel}))
GROUP BY {place}"""

ZIP_RECENT_CHANGE_SQL = RECENT_AND_PRIOR_SQL.format(
    panel=ZIP_DAILY_SQL, place="state, zip, fips, county, population"
)

RECENT_CHANGE_SQL = f"""
SELECT 'county' AS level, * RENAME (county AS place)
FROM ({RECENT_AND_PRIOR_SQL.format(panel=COUNTY_CASES_SQL, place="state, county, fips")})
UNION ALL
SELECT 'zip', * EXCLUDE (county, population) FROM ({ZIP_RECENT_CHANGE_SQL})"""

TOP_ZIPS_SQL = f"""
SELECT state, county,
    CAST(row_number() OVER (
        PARTITION BY state, county ORDER BY recent_cases / population DESC, zip
    ) AS INTEGER) AS rank,
    zip, population, recent_cases, recent_cases / population * 100000 AS recent_100k
FROM ({ZIP_RECENT_CHANGE_SQL})
WHERE recent_cases IS NOT NULL AND county IS NOT NULL AND population > 0
QUALIFY rank <= 3"""

COUNTY_INCIDENCE_SQL = f"""
SELECT *, new_cases_100k_avg AS rate,
    CASE WHEN rate IS NOT NULL THEN sum(new_cases) OVER (series ROWS 6 PRECEDING) END AS week_cases,
    week_cases * 100000 >= 15 * 7 * population AS is_high,
    lead(date) OVER series IS NULL AS is_last
FROM ({COUNTY_CASES_SQL}) {COUNTY_WINDOW_SQL}"""

TREND_CLASSES_SQL = f"""
SELECT state, county, fips, date, rate, lag(rate, 14) OVER series AS earlier_rate,
    CASE WHEN is_high THEN 'high' WHEN NOT is_high THEN 'low' END AS level,
    CASE WHEN 10 * week_cases > 11 * lag(week_cases, 14) OVER series THEN 'increasing'
         WHEN 10 * week_cases < 9 * lag(week_cases, 14) OVER series THEN 'decreasing'
         WHEN rate + earlier_rate IS NOT NULL THEN 'steady' END AS direction
FROM ({COUNTY_INCIDENCE_SQL}) {COUNTY_WINDOW_SQL}"""

HIGH_INCIDENCE_PERIODS_SQL = f"""
SELECT state, county, min(date) AS start_date, max(date) AS end_date,
    CAST(count(*) AS INTEGER) AS days, CAST(sum(new_cases) AS BIGINT) AS new_cases,
    max(rate) AS peak_rate, first(date ORDER BY week_cases DESC, date) AS peak_date,
    bool_or(is_last) AS ongoing
FROM (
    SELECT *, date - CAST(row_number() OVER series AS INTEGER) AS spell
    FROM ({COUNTY_INCIDENCE_SQL}) WHERE is_high {COUNTY_WINDOW_SQL}
)
GROUP BY state, county, spell"""

CUMULATIVE_SNAPSHOT_SQL = f"""
SELECT level, state, place, fips, population, max(date) AS as_of, arg_max(p.cases, date) AS cases,
    arg_max(p.cases, date) / nullif(population, 0) * 100000 AS cases_per_100k,
    arg_max(deaths, date) FILTER (deaths IS NOT NULL) AS deaths,
    CAST(sum(new_tests) AS BIGINT) AS tests
FROM (
    SELECT 'county' AS level, county AS place, * FROM ({COUNTY_DAILY_SQL})
    UNION ALL BY NAME
    SELECT 'zip' AS level, zip AS place, * FROM ({ZIP_DAILY_SQL})
) AS p
GROUP BY level, state, place, fips, population"""

WEEKLY_SUMMARY_SQL = f"""
WITH weeks AS (
    SELECT state, county, {WEEK_START_SQL.format("date")} AS week, CAST(count(*) AS INTEGER) AS days,
        CAST(sum(COLUMNS(['new_cases', 'new_deaths', 'new_tests'])) AS BIGINT),
        sum(d.new_cases) / nullif(max(population), 0) AS share,
        avg(icu_percent_occupied) AS icu_percent_occupied
    FROM ({COUNTY_DAILY_SQL}) AS d GROUP BY 1, 2, 3
)
SELECT state, county, week, days, new_cases, new_deaths, new_tests,
    share * 100000 AS new_cases_100k, icu_percent_occupied,
    CASE WHEN share IS NOT NULL THEN CAST(
        rank() OVER (PARTITION BY state, week ORDER BY share DESC NULLS LAST) AS INTEGER
    ) END AS state_rank
FROM weeks"""
