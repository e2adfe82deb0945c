"""DuckDB SQL for the rows that each trained model scores, excluding the prediction columns."""

from epitally.plans.occupancy_sql import BED_METRICS_SQL, WEEKLY_OCCUPANCY_SQL
from epitally.sources.cells_sql import COUNTED_CELLS_SQL

FORECAST_WEEKS_SQL = f"""
WITH fridays AS (
    SELECT state, name AS county, date, amount FROM ({COUNTED_CELLS_SQL})
    WHERE feed = 'cases_by_county' AND amount IS NOT NULL AND isodow(date) = 5
      AND (state, name) IN (SELECT (state, county) FROM county_codes WHERE fips IS NOT NULL)
)
SELECT state, county, f.date, greatest(f.amount - earlier.amount, 0) AS this_week,
    greatest(later.amount - f.amount, 0) AS actual
FROM fridays AS f
JOIN fridays AS earlier USING (state, county)
JOIN fridays AS later USING (state, county)
WHERE earlier.date = f.date - 7 AND later.date = f.date + 7
QUALIFY dense_rank() OVER (ORDER BY f.date DESC) <= 8"""

STRAIN_WEEKS_SQL = f"""
WITH weeks AS (SELECT * FROM ({WEEKLY_OCCUPANCY_SQL}) WHERE icu_percent_occupied IS NOT NULL)
SELECT state, county, w.collection_week, w.icu_percent_occupied,
    round(later.icu_percent_occupied, 6) >= 0.85 AS strained
FROM weeks AS w JOIN weeks AS later USING (state, county)
WHERE later.collection_week = w.collection_week + 7
QUALIFY dense_rank() OVER (ORDER BY w.collection_week DESC) <= 8"""

IMPUTED_ROWS_SQL = f"""
SELECT hospital_pk, collection_week, inpatient_beds, inpatient_beds_occupied AS observed,
    observed IS NOT NULL AS is_test
FROM ({BED_METRICS_SQL})
WHERE collection_week IS NOT NULL AND inpatient_beds > 0
QUALIFY observed IS NULL OR dense_rank() OVER (ORDER BY collection_week DESC) <= 4"""
