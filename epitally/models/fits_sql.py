"""DuckDB SQL equivalents of the closed-form fits, using their default parameters."""

from epitally.plans.county_sql import COUNTY_CASES_SQL
from epitally.plans.statewide_sql import STATE_CASES_SQL, STATE_DEATHS_SQL

GROWTH_RATES_SQL = f"""
WITH days AS ({COUNTY_CASES_SQL})
SELECT state, county, friday.date, CAST(count(*) AS INTEGER) AS points,
    regr_slope(ln(1 + d.new_cases), d.date - friday.date) AS growth_rate,
    regr_intercept(ln(1 + d.new_cases), d.date - friday.date) AS log_level
FROM days AS friday JOIN days AS d USING (state, county)
WHERE isodow(friday.date) = 5 AND friday.date - d.date BETWEEN 0 AND 27 AND d.new_cases IS NOT NULL
GROUP BY state, county, friday.date HAVING count(*) >= 14"""

DEATH_LAGS_SQL = f"""
SELECT state, CAST(d.date - c.date AS INTEGER) AS lag_days, CAST(count(*) AS INTEGER) AS pairs,
    corr(avg_new_deaths, avg_new_cases) AS correlation,
    regr_slope(avg_new_deaths, avg_new_cases) AS deaths_per_case
FROM ({STATE_CASES_SQL}) AS c JOIN ({STATE_DEATHS_SQL}) AS d USING (state)
WHERE d.date - c.date BETWEEN 0 AND 28 AND avg_new_cases + avg_new_deaths IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 30 AND count(DISTINCT avg_new_cases) > 1 AND count(DISTINCT avg_new_deaths) > 1
QUALIFY row_number() OVER (PARTITION BY state ORDER BY round(correlation, 9) DESC, lag_days) = 1"""
