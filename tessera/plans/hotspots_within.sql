-- uses: site_training_table
-- Hotspots within 500 m of each store, by brute-force distance over all pairs.
SELECT s.store_id,
       CASE WHEN s.lat IS NULL OR s.lon IS NULL THEN NULL
            ELSE (SELECT count(*) FROM hotspots h WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, power(sin(radians(h.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(h.lat)) * power(sin(radians(h.lon - s.lon) / 2), 2)))) <= 500) END AS hotspot_count
FROM site_training_table s
