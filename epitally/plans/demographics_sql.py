"""The age and race tables in DuckDB SQL."""

from epitally.plans.county_sql import INCREASE_SQL
from epitally.sources.cells_sql import COUNTED_CELLS_SQL, WEEK_START_SQL

AGE_LABEL_SQL = "replace(replace(substr(name, 5), '_to_', '-'), 'plus', '+')"

RACE_LABEL_SQL = """
CASE WHEN name = 'african_american' THEN 'Black'
     WHEN name IN ('white', 'hispanic', 'asian', 'other') THEN upper(name[1]) || name[2:]
     ELSE name END"""

LATEST_INDICATORS_SQL = f"""
WITH counts AS (
    SELECT state, feed, name, date, split_part(feed, '_by_', 2) AS breakdown,
        if(breakdown = 'age', coalesce(amount, 0), amount) AS figure
    FROM ({COUNTED_CELLS_SQL}) WHERE suffix(feed, '_by_age') OR suffix(feed, '_by_race')
), latest AS (
    SELECT state, breakdown, name, date,
        max(figure) FILTER (prefix(feed, 'cases')) AS cases,
        max(figure) FILTER (prefix(feed, 'confirmed')) AS confirmed,
        max(figure) FILTER (prefix(feed, 'probable')) AS probable
    FROM counts GROUP BY state, breakdown, name, date HAVING count(*) = 3
    QUALIFY date = max(date) OVER (PARTITION BY state, breakdown)
)
SELECT * FROM latest WHERE NOT contains(name, if(breakdown = 'age', 'unknown', 'not_available'))"""

INDICATOR_SNAPSHOT_SQL = f"""
SELECT state, breakdown, name AS group_name,
    unnest(['Confirmed cases', 'Confirmed deaths', 'Probable deaths']) AS variable,
    unnest([cases, confirmed, probable]) AS value
FROM ({LATEST_INDICATORS_SQL})"""

GROUP_TOTALS_SQL = f"""
SELECT state, breakdown, if(breakdown = 'age', {AGE_LABEL_SQL}, {RACE_LABEL_SQL}) AS group_name,
    cases AS confirmed_cases, confirmed + probable AS deaths
FROM ({LATEST_INDICATORS_SQL})"""

AGE_SNAPSHOT_SQL = f"""
SELECT state, group_name AS age, confirmed_cases, deaths
FROM ({GROUP_TOTALS_SQL}) WHERE breakdown = 'age'"""

RACE_SNAPSHOT_SQL = f"""
SELECT state, group_name AS race, confirmed_cases, deaths
FROM ({GROUP_TOTALS_SQL}) WHERE breakdown = 'race'"""

DEMOGRAPHIC_RATES_SQL = f"""
SELECT *, confirmed_cases / nullif(population, 0) * 100000 AS cases_per_100k,
    deaths / nullif(population, 0) * 100000 AS deaths_per_100k
FROM ({GROUP_TOTALS_SQL}) LEFT JOIN group_population USING (state, breakdown, group_name)"""

NEW_CASES_BY_AGE_SQL = f"""
SELECT state, name, date, cases, {INCREASE_SQL.format("cases")} AS new_cases
FROM (SELECT *, coalesce(amount, 0) AS cases FROM ({COUNTED_CELLS_SQL}) WHERE feed = 'cases_by_age')
WINDOW series AS (PARTITION BY state, name ORDER BY date)"""

WEEKLY_CASES_BY_AGE_SQL = f"""
SELECT state, week, CAST(COLUMNS('^age_') AS BIGINT)
FROM (
    SELECT state, {WEEK_START_SQL.format("date")} AS week, name, new_cases FROM ({NEW_CASES_BY_AGE_SQL})
)
PIVOT (sum(new_cases) FOR name IN (
    'age_0_to_9', 'age_10_to_19', 'age_20_to_29', 'age_30_to_39', 'age_40_to_49', 'age_50_to_59',
    'age_60_to_69', 'age_70_to_79', 'age_80plus', 'age_unknown'
))"""
