"""DuckDB SQL for the map tables, using recursive CTEs over all pairs of adjacent counties."""

from epitally.plans.county_sql import COUNTY_CASES_SQL
from epitally.plans.occupancy_sql import WEEKLY_OCCUPANCY_SQL
from epitally.plans.trends_sql import COUNTY_INCIDENCE_SQL

NEIGHBOURS_SQL = """
WITH sides AS (
    SELECT fips, if(arc < 0, -arc - 1, arc) AS segment
    FROM (SELECT fips, unnest(arcs) AS arc FROM map_features)
)
SELECT DISTINCT a.fips, b.fips AS neighbour
FROM sides AS a JOIN sides AS b USING (segment) WHERE a.fips <> b.fips"""

# Query template: call ``format`` with the name of a table that has a ``share`` column.
FRACTION_LABELS_SQL = """
WITH RECURSIVE convergents(share, h, k, h_before, k_before, remainder) AS (
    SELECT DISTINCT share, floor(share), 1::DOUBLE, 1::DOUBLE, 0::DOUBLE, share - floor(share)
    FROM {0}
    UNION ALL
    SELECT share, floor(1 / remainder) * h + h_before, floor(1 / remainder) * k + k_before, h, k,
        1 / remainder - floor(1 / remainder)
    FROM convergents WHERE remainder > 0.01::DOUBLE * k * k
)
SELECT share, h::BIGINT || ' in ' || k::BIGINT || ' residents' AS fraction_label
FROM convergents WHERE remainder <= 0.01::DOUBLE * k * k"""

MAP_METRICS_SQL = f"""
WITH latest AS (
    SELECT fips, cases / nullif(population, 0) * 100000 AS cases_per_100k,
        cases_per_100k / 100000 AS share
    FROM ({COUNTY_CASES_SQL})
    QUALIFY row_number() OVER (PARTITION BY fips ORDER BY date DESC, state DESC, county DESC) = 1
)
SELECT feature_id, fips, name AS county_name, cases_per_100k,
    format('{{:,}}', CAST(round(cases_per_100k) AS BIGINT)) AS rate_label, fraction_label
FROM map_features
LEFT JOIN latest USING (fips)
LEFT JOIN ({FRACTION_LABELS_SQL.format("latest")}) USING (share)"""

HOTSPOT_CLUSTERS_SQL = f"""
WITH RECURSIVE high AS (
    SELECT date, state, county, fips, population
    FROM ({COUNTY_INCIDENCE_SQL}) WHERE is_high AND isodow(date) = 5
), neighbours AS ({NEIGHBOURS_SQL}),
reached AS (
    SELECT date, state, county, fips, high AS member FROM high
    UNION
    SELECT r.date, r.state, r.county, r.fips, high
    FROM reached AS r
    JOIN neighbours AS n ON n.fips = r.member.fips
    JOIN high ON high.date = r.date AND high.fips = n.neighbour
)
SELECT date, state, county, fips, min(member.fips) AS cluster_fips, count(*) AS cluster_size,
    CAST(sum(member.population) AS BIGINT) AS cluster_population
FROM reached GROUP BY date, state, county, fips"""

NEAREST_ICU_CAPACITY_SQL = f"""
WITH RECURSIVE weeks AS ({WEEKLY_OCCUPANCY_SQL}), neighbours AS ({NEIGHBOURS_SQL}),
distances(fips, target, hops) USING KEY (fips, target) AS (
    SELECT DISTINCT fips, fips, 0 FROM weeks
    UNION ALL
    SELECT DISTINCT d.fips, n.neighbour, d.hops + 1
    FROM distances AS d JOIN neighbours AS n ON n.fips = d.target
    ANTI JOIN recurring.distances AS known ON known.fips = d.fips AND known.target = n.neighbour
), nearest AS (
    SELECT d.fips, collection_week, target AS nearest_fips, hops
    FROM distances AS d JOIN weeks ON weeks.fips = d.target
    WHERE round(icu_beds - icu_beds_occupied, 3) >= 50
    QUALIFY row_number() OVER (PARTITION BY d.fips, collection_week ORDER BY hops, target) = 1
)
SELECT state, county, fips, collection_week, nearest_fips, hops
FROM weeks LEFT JOIN nearest USING (fips, collection_week)"""
