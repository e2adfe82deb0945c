"""The county time series in DuckDB SQL, each computed separately and then joined."""

from epitally.plans.geography_sql import LISTED_COUNTIES_SQL
from epitally.plans.occupancy_sql import DAILY_OCCUPANCY_SQL
from epitally.sources.cells_sql import COUNTED_CELLS_SQL

# Templates to ``format`` with a column name. The query must define a window named ``series``.
INCREASE_SQL = "if({0} < lag({0}) OVER series, 0, {0} - lag({0}) OVER series)"
WEEK_MEAN_SQL = """
CASE WHEN count({0}) OVER (series ROWS 6 PRECEDING) = 7
     THEN avg({0}) OVER (series ROWS 6 PRECEDING) END"""

COUNTY_WINDOW_SQL = "WINDOW series AS (PARTITION BY state, county ORDER BY date)"

COUNTY_COUNTS_SQL = f"""
SELECT state, feed, name AS county, date, coalesce(amount, 0) AS amount
FROM ({COUNTED_CELLS_SQL})"""

COUNTY_CASES_SQL = f"""
WITH counties AS (
    SELECT state, county, fips, population
    FROM county_codes JOIN county_population USING (county, fips)
    QUALIFY row_number() OVER (PARTITION BY state, county ORDER BY fips) = 1
), changes AS (
    SELECT state, date, county, fips, population, amount AS cases,
        {INCREASE_SQL.format("amount")} AS new_cases,
        new_cases / nullif(population, 0) * 100000 AS new_cases_100k
    FROM ({COUNTY_COUNTS_SQL}) JOIN counties USING (state, county)
    WHERE feed = 'cases_by_county' {COUNTY_WINDOW_SQL}
)
SELECT * EXCLUDE (new_cases_100k), {WEEK_MEAN_SQL.format("new_cases")} AS new_cases_avg,
    new_cases_100k, {WEEK_MEAN_SQL.format("new_cases_100k")} AS new_cases_100k_avg
FROM changes {COUNTY_WINDOW_SQL}"""

DEATH_PAIRS_SQL = f"""
SELECT state, date, county, fips, c.amount AS confirmed, p.amount AS probable
FROM ({COUNTY_COUNTS_SQL}) AS c
JOIN ({COUNTY_COUNTS_SQL}) AS p USING (state, county, date)
JOIN ({LISTED_COUNTIES_SQL}) USING (state, county)
WHERE c.feed = 'confirmed_deaths_by_county' AND p.feed = 'probable_deaths_by_county'"""

COUNTY_DEATHS_SQL = f"""
WITH changes AS (
    SELECT state, date, county, fips, deaths, {INCREASE_SQL.format("deaths")} AS new_deaths
    FROM (SELECT *, confirmed + probable AS deaths FROM ({DEATH_PAIRS_SQL})) {COUNTY_WINDOW_SQL}
)
SELECT *, {WEEK_MEAN_SQL.format("new_deaths")} AS new_deaths_avg FROM changes {COUNTY_WINDOW_SQL}"""

COUNTY_TESTS_SQL = f"""
SELECT state, date, county, fips, amount AS new_tests,
    {WEEK_MEAN_SQL.format("amount")} AS new_tests_avg
FROM ({COUNTY_COUNTS_SQL}) JOIN ({LISTED_COUNTIES_SQL}) USING (state, county)
WHERE feed = 'tests_by_county' {COUNTY_WINDOW_SQL}"""

COUNTY_POSITIVITY_SQL = f"""
SELECT state, date, county, fips,
    max(value) FILTER (suffix(name, '_percent_positive')) / 100 AS pos,
    max(value) FILTER (suffix(name, '_rolling_avg')) / 100 AS pos_avg
FROM (
    SELECT *, regexp_replace(name, '_(percent_positive|rolling_avg)$', '') AS county
    FROM ({COUNTED_CELLS_SQL}) WHERE feed = 'positivity_by_county'
) JOIN ({LISTED_COUNTIES_SQL}) USING (state, county)
WHERE county <> name
GROUP BY state, date, county, fips"""

COUNTY_DAILY_SQL = f"""
SELECT * FROM ({COUNTY_CASES_SQL})
LEFT JOIN (SELECT * EXCLUDE (fips) FROM ({COUNTY_DEATHS_SQL})) USING (state, county, date)
LEFT JOIN (SELECT * EXCLUDE (fips) FROM ({COUNTY_TESTS_SQL})) USING (state, county, date)
LEFT JOIN (SELECT * EXCLUDE (fips) FROM ({COUNTY_POSITIVITY_SQL})) USING (state, county, date)
LEFT JOIN (
    SELECT * EXCLUDE (fips, collection_week) FROM ({DAILY_OCCUPANCY_SQL})
    QUALIFY row_number() OVER (PARTITION BY state, county, date ORDER BY collection_week DESC) = 1
) USING (state, county, date)"""
