-- uses: site_training_table
-- Every village office with every brand, with hotspots and same/other-company stores within 500 m
-- (null counts for a village without an office point).
WITH brands AS (SELECT DISTINCT company, format FROM site_training_table),
hot AS (
  SELECT v.county, v.town, v.village, v.office_lat IS NOT NULL AND v.office_lon IS NOT NULL AS has_point,
         (SELECT count(*) FROM hotspots h WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, power(sin(radians(h.lat - v.office_lat) / 2), 2) + cos(radians(v.office_lat)) * cos(radians(h.lat)) * power(sin(radians(h.lon - v.office_lon) / 2), 2)))) <= 500) AS hotspot_count
  FROM village_population v
),
near AS (
  SELECT v.county, v.town, v.village, s.company, count(*) AS n
  FROM village_population v JOIN site_training_table s
    ON s.lat IS NOT NULL AND s.lon IS NOT NULL AND 2 * 6371008.8 * asin(sqrt(least(1.0, power(sin(radians(s.lat - v.office_lat) / 2), 2) + cos(radians(v.office_lat)) * cos(radians(s.lat)) * power(sin(radians(s.lon - v.office_lon) / 2), 2)))) <= 500
  GROUP BY ALL
)
SELECT v.county, v.town, v.village, b.company, b.format, v.population,
       CASE WHEN h.has_point THEN h.hotspot_count END AS hotspot_count,
       CASE WHEN h.has_point THEN coalesce((SELECT sum(n) FROM near WHERE near.county = v.county AND near.town = v.town
                 AND near.village = v.village AND near.company = b.company), 0)::BIGINT END AS own_stores,
       CASE WHEN h.has_point THEN coalesce((SELECT sum(n) FROM near WHERE near.county = v.county AND near.town = v.town
                 AND near.village = v.village AND near.company <> b.company), 0)::BIGINT END AS rival_stores
FROM village_population v CROSS JOIN brands b JOIN hot h USING (county, town, village)
