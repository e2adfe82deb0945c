"""DuckDB SQL for estimated hospital patients by county."""

from epitally.plans.geography_sql import COUNTIES_WITH_FIPS_SQL
from epitally.plans.statewide_sql import STATE_HOSPITALIZATIONS_SQL

COUNTY_PATIENTS_SQL = f"""
WITH counties AS ({COUNTIES_WITH_FIPS_SQL}),
reports AS (
    SELECT state, fips_code AS fips, collection_week, confirmed_patients_7_day_avg AS patients
    FROM hospital_weeks WHERE collection_week IS NOT NULL
), weights AS (
    SELECT state, county, fips, collection_week,
        coalesce(sum(patients) FILTER (isfinite(patients) AND patients >= 0), 0) AS weight
    FROM reports JOIN counties USING (state, fips) GROUP BY ALL
), weeks AS (
    SELECT state, collection_week, sum(weight) AS total FROM weights GROUP BY ALL HAVING total > 0
), days AS (
    SELECT census.*, collection_week, total
    FROM ({STATE_HOSPITALIZATIONS_SQL}) AS census
    ASOF JOIN weeks ON census.state = weeks.state AND date >= collection_week
)
SELECT state, date, county, fips, collection_week, weight / total AS share,
    days.acute * share AS acute, days.icu * share AS icu, days.total_hospit * share AS total_hospit
FROM days JOIN counties USING (state)
LEFT JOIN weights USING (state, county, fips, collection_week)"""
