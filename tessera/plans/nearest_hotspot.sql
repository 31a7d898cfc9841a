-- uses: site_training_table
-- The nearest hotspot of each store with coordinates, ties to the lowest id, by brute force.
WITH d AS (
  SELECT s.store_id, h.hotspot_id, h.hotspot_type, 2 * 6371008.8 * asin(sqrt(least(1.0, power(sin(radians(h.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(h.lat)) * power(sin(radians(h.lon - s.lon) / 2), 2)))) AS distance_m
  FROM site_training_table s, hotspots h WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY distance_m, hotspot_id) AS rn FROM d)
SELECT store_id, hotspot_id AS nearest_hotspot_id, hotspot_type AS nearest_hotspot_type, distance_m AS nearest_hotspot_m
FROM r WHERE rn = 1
