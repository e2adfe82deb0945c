"""DuckDB SQL for the examined and discarded counts of each cleaning rule."""

from epitally.plans.occupancy import BED_METRICS, BED_COLUMN_PAIRS
from epitally.sources.cells_sql import CURRENT_FIELDS_SQL, NUMBER_SQL
from epitally.sources.feeds import ALL_FEEDS

_MISSING = "({0} IS NULL OR isnan({0}) OR {0} = -999999)"
_INCOMPLETE_PAIR = {
    ward: " <> ".join(_MISSING.format(BED_METRICS[metric]) for metric in pair)
    for ward, pair in BED_COLUMN_PAIRS.items()
}

CLEANING_LOSSES_SQL = f"""
WITH halves AS (
    SELECT collection_week, {_INCOMPLETE_PAIR["inpatient"]} AS inpatient, {_INCOMPLETE_PAIR["icu"]} AS icu
    FROM hospital_weeks
), cells AS (
    SELECT feed, date, text, value FROM ({CURRENT_FIELDS_SQL}) WHERE slot >= 0 AND date IS NOT NULL
    QUALIFY slot = max(slot) OVER (PARTITION BY state, feed, name, date)
)
SELECT 'hospital_weeks' AS source, 'missing_marker' AS rule, subject, count(*) AS examined,
    count(*) FILTER (isnan(figure) OR figure = -999999) AS discarded
FROM hospital_weeks UNPIVOT INCLUDE NULLS (figure FOR subject IN (COLUMNS('_7_day_')))
GROUP BY subject
UNION ALL
SELECT 'hospital_weeks', 'half_pair', 'inpatient', count(*), count(*) FILTER (inpatient) FROM halves
UNION ALL
SELECT 'hospital_weeks', 'half_pair', 'icu', count(*), count(*) FILTER (icu)
FROM halves WHERE NOT inpatient
UNION ALL
SELECT 'hospital_weeks', 'no_week', 'collection_week', count(*), count(*) - count(collection_week)
FROM halves WHERE NOT inpatient AND NOT icu
UNION ALL
SELECT 'zip_overlap', 'not_numeric', subject, count(*),
    count(ratio) - count({NUMBER_SQL.format("ratio")})
FROM zip_overlap UNPIVOT INCLUDE NULLS (ratio FOR subject IN (COLUMNS('_ratio')))
GROUP BY subject
UNION ALL
SELECT 'feed_pages', 'not_numeric', feed, count(date), count(text) - count(value)
FROM (SELECT unnest({[feed.name for feed in ALL_FEEDS]}) AS feed) LEFT JOIN cells USING (feed)
GROUP BY feed"""
