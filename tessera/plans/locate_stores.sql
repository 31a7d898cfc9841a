-- uses: site_training_table
-- Nearest village office of each store with coordinates, and whether it agrees with the recorded area.
WITH d AS (
  SELECT s.store_id, s.county AS s_county, s.district AS s_district, s.village AS s_village,
         v.county, v.town, v.village, 2 * 6371008.8 * asin(sqrt(least(1.0, power(sin(radians(v.office_lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(v.office_lat)) * power(sin(radians(v.office_lon - s.lon) / 2), 2)))) AS distance_m
  FROM site_training_table s, village_population v
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND v.office_lat IS NOT NULL AND v.office_lon IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY distance_m, county, town, village) AS rn FROM d)
SELECT store_id, county, town, village, distance_m,
       coalesce(s_county = county AND s_district = town AND s_village = village, false) AS area_agrees
FROM r WHERE rn = 1
