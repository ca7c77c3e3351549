"""DuckDB SQL for the jobs that aggregate lending by geography."""

from tractlens.plans.shared_sql import HAS_TRACT, TRACT_KEY

_ACTIVITY_AGGREGATES = """count(*) AS loans,
    count(*) FILTER (area_concentrated_poverty = 1) AS underserved_loans,
    sum(upb_orig)::DECIMAL(26, 2) AS upb_total"""

LENDING_ACTIVITY_ROLLUP = f"""
SELECT 'tract' AS geo_level, {TRACT_KEY}, {_ACTIVITY_AGGREGATES},
       loans / sum(loans) OVER (PARTITION BY state_fips, county_fips) AS share_of_parent
FROM loan_records GROUP BY {TRACT_KEY}
UNION ALL
SELECT 'county', state_fips, county_fips, NULL, {_ACTIVITY_AGGREGATES},
       loans / sum(loans) OVER (PARTITION BY state_fips)
FROM loan_records GROUP BY state_fips, county_fips
UNION ALL
SELECT 'state', state_fips, NULL, NULL, {_ACTIVITY_AGGREGATES}, loans / sum(loans) OVER ()
FROM loan_records GROUP BY state_fips
UNION ALL
SELECT 'all', NULL, NULL, NULL, {_ACTIVITY_AGGREGATES}, NULL FROM loan_records HAVING count(*) > 0
"""

TRACT_LENDING_CHANGE = f"""
WITH present AS (
    SELECT {TRACT_KEY}, count(*) AS n_now, avg(rate_orig) AS rate_now
    FROM loan_records WHERE {HAS_TRACT} GROUP BY ALL
), earlier AS (
    SELECT {TRACT_KEY}, count(*) AS n_before, avg(rate_orig) AS rate_before
    FROM wh_loans JOIN wh_tracts USING (tract_id) JOIN wh_counties USING (county_id) GROUP BY ALL
)
SELECT {TRACT_KEY}, coalesce(n_before, 0) AS loans_before, coalesce(n_now, 0) AS loans_now,
       loans_now - loans_before AS loans_change, rate_before, rate_now
FROM present FULL JOIN earlier USING ({TRACT_KEY})
"""

_BOUNDARIES = f"""(
    SELECT * FROM tract_boundaries
    WHERE {HAS_TRACT} AND list_bool_and([
        coalesce(len(ring) >= 4 AND ring[1] = ring[-1]
                 AND len([p FOR p IN ring IF isfinite(p.lon + p.lat)]) = len(ring), false)
        FOR ring IN rings])
    QUALIFY shape_id = max(shape_id) OVER (PARTITION BY {TRACT_KEY})
)"""

# Signed ring areas by the trapezoid rule; clockwise rings are positive.
_RING_AREAS = """[
    list_sum([(ring[i + 1].lon - ring[i].lon)
              * (ring[i + 1].lat - ring[1].lat + (ring[i].lat - ring[1].lat)) / 2
              FOR i IN range(1, len(ring))])
    FOR ring IN rings]"""

TRACT_LENDING_MAP = f"""
WITH lending AS (
    SELECT {TRACT_KEY}, {_ACTIVITY_AGGREGATES}, avg(rate_orig) AS avg_rate
    FROM loan_records WHERE {HAS_TRACT} GROUP BY ALL
), shapes AS (
    SELECT *, {_RING_AREAS} AS areas, [p.lon FOR p IN flatten(rings)] AS lons,
           [p.lat FOR p IN flatten(rings)] AS lats
    FROM {_BOUNDARIES}
)
SELECT {TRACT_KEY}, coalesce(loans, 0) AS loans,
       coalesce(underserved_loans, 0) AS underserved_loans, upb_total, avg_rate, shape_id,
       len([a FOR a IN areas IF a > 0])::INT AS parts,
       len([a FOR a IN areas IF a < 0])::INT AS holes,
       list_sum(areas) AS area, list_min(lons) AS min_lon, list_min(lats) AS min_lat,
       list_max(lons) AS max_lon, list_max(lats) AS max_lat
FROM lending FULL JOIN shapes USING ({TRACT_KEY})
"""

RATE_HOT_SPOTS = f"""
WITH tracts AS MATERIALIZED (
    SELECT *, count(*) OVER () AS n, avg(avg_rate) OVER () AS m, stddev_pop(avg_rate) OVER () AS s
    FROM (SELECT {TRACT_KEY}, avg(rate_orig) AS avg_rate
          FROM loan_records WHERE rate_orig IS NOT NULL GROUP BY ALL)
    JOIN {_BOUNDARIES} USING ({TRACT_KEY})
), corners AS (
    SELECT shape_id, avg_rate, unnest(flatten(rings), recursive := true) FROM tracts
), around AS (
    SELECT shape_id, count(*) AS local_tracts, avg(rate) AS local_rate
    FROM (SELECT DISTINCT a.shape_id, b.shape_id AS other, b.avg_rate AS rate
          FROM corners a JOIN corners b USING (lon, lat))
    GROUP BY shape_id
)
SELECT {TRACT_KEY}, avg_rate, local_tracts, local_rate,
       (local_rate - m) / nullif(s, 0) * sqrt(local_tracts * (n - 1) / nullif(n - local_tracts, 0))
           AS z_score,
       CASE WHEN z_score > 1.96 THEN 'hot' WHEN z_score < -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM tracts JOIN around USING (shape_id)
"""

UNDERSERVED_ZONES = f"""
WITH RECURSIVE outlines AS (
    SELECT [{TRACT_KEY}] AS tract, rings FROM {_BOUNDARIES}
), placed AS (
    SELECT [{TRACT_KEY}] AS tract, * FROM loan_records WHERE {HAS_TRACT}
), underserved AS (
    SELECT tract FROM placed SEMI JOIN outlines USING (tract) GROUP BY tract
    HAVING sum(CASE area_concentrated_poverty WHEN 1 THEN 1 WHEN 0 THEN -1 END) > 0
), corners AS (
    SELECT tract, unnest(flatten(rings), recursive := true) FROM outlines
), adjoining AS MATERIALIZED (
    SELECT DISTINCT a.tract, b.tract AS other FROM corners a JOIN corners b USING (lon, lat)
), reach AS (
    SELECT tract AS origin, tract FROM underserved
    UNION
    SELECT origin, other FROM reach JOIN adjoining USING (tract) WHERE other IN (FROM underserved)
), sides AS (
    SELECT DISTINCT zone, other AS tract, other IN (FROM underserved) AS inside
    FROM (SELECT tract, min(origin) AS zone FROM reach GROUP BY tract) JOIN adjoining USING (tract)
)
SELECT zone[1] AS state_fips, zone[2] AS county_fips, zone[3] AS tract_2020,
       count(DISTINCT tract) FILTER (inside) AS tracts, count(enterprise) FILTER (inside) AS loans,
       avg(rate_orig) FILTER (inside) AS avg_rate,
       count(DISTINCT tract) FILTER (NOT inside) AS border_tracts,
       count(enterprise) FILTER (NOT inside) AS border_loans,
       avg(rate_orig) FILTER (NOT inside) AS border_rate
FROM sides LEFT JOIN placed USING (tract) GROUP BY zone
"""
