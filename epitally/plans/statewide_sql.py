"""The statewide series in DuckDB SQL, each computed separately and then joined."""

from epitally.plans.county_sql import WEEK_MEAN_SQL
from epitally.sources.cells_sql import COUNTED_CELLS_SQL, CURRENT_FIELDS_SQL

STATE_WINDOW_SQL = "WINDOW series AS (PARTITION BY state ORDER BY date)"

CENSUS_RECORDS_SQL = f"""
SELECT state, date, max(amount) FILTER (slot = 0) AS acute, max(amount) FILTER (slot = 1) AS icu,
    max(amount) FILTER (slot = 2) AS total_hospit
FROM ({CURRENT_FIELDS_SQL}) WHERE feed = 'hospital_census' GROUP BY state, date"""

STATE_HOSPITALIZATIONS_SQL = f"""
SELECT *, {WEEK_MEAN_SQL.format("total_hospit")} AS total_hospit_avg
FROM ({CENSUS_RECORDS_SQL}) WHERE acute IS NOT NULL {STATE_WINDOW_SQL}"""

STATE_TESTS_SQL = f"""
WITH days AS (
    SELECT state, date,
        max(amount) FILTER (slot >= 0 AND name = 'number_of_tests') AS new_tests,
        max(amount) FILTER (slot >= 0 AND name = 'number_of_positives') AS positives,
        max(value) FILTER (slot >= 0 AND name = 'percent_positive') / 100 AS pos,
        max(value) FILTER (slot >= 0 AND name = 'rolling_avg') / 100 AS pos_avg
    FROM ({CURRENT_FIELDS_SQL}) WHERE feed = 'tests_statewide' GROUP BY state, date
)
SELECT state, date, new_tests, {WEEK_MEAN_SQL.format("new_tests")} AS new_tests_avg,
    CASE WHEN count(new_tests) OVER series = count(*) OVER series
         THEN CAST(sum(new_tests) OVER series AS BIGINT) END AS total_tests,
    positives, pos, pos_avg
FROM days {STATE_WINDOW_SQL}"""

STATE_TOTALS_SQL = f"SELECT * FROM ({COUNTED_CELLS_SQL}) WHERE name = 'count'"

STATE_CASES_SQL = f"""
WITH changes AS (
    SELECT state, date, amount AS cases, amount - lag(amount) OVER series AS new_cases
    FROM ({STATE_TOTALS_SQL}) WHERE feed = 'cases_statewide' {STATE_WINDOW_SQL}
)
SELECT *, {WEEK_MEAN_SQL.format("new_cases")} AS avg_new_cases FROM changes {STATE_WINDOW_SQL}"""

STATE_DEATHS_SQL = f"""
WITH totals AS (
    SELECT state, date, c.amount + coalesce(p.amount, 0) AS deaths
    FROM ({STATE_TOTALS_SQL} AND feed = 'confirmed_deaths_statewide') AS c
    LEFT JOIN ({STATE_TOTALS_SQL} AND feed = 'probable_deaths_statewide') AS p USING (state, date)
), changes AS (
    SELECT *, deaths - lag(deaths) OVER series AS new_deaths FROM totals {STATE_WINDOW_SQL}
)
SELECT *, {WEEK_MEAN_SQL.format("new_deaths")} AS avg_new_deaths FROM changes {STATE_WINDOW_SQL}"""

STATE_DAILY_SQL = f"""
SELECT * FROM ({STATE_HOSPITALIZATIONS_SQL})
FULL JOIN ({STATE_TESTS_SQL}) USING (state, date)
FULL JOIN ({STATE_CASES_SQL}) USING (state, date)
FULL JOIN ({STATE_DEATHS_SQL}) USING (state, date)"""

HEADLINES_SQL = f"""
SELECT state, date, new_cases, new_deaths, total_hospit,
    total_hospit - lag(total_hospit) OVER series AS hospit_change
FROM ({STATE_DAILY_SQL}) {STATE_WINDOW_SQL}
QUALIFY lead(date) OVER series IS NULL"""
