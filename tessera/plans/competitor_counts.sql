-- uses: site_training_table
-- Same-company and other-company stores within 500 m of each store, by brute force.
WITH p AS (SELECT * FROM site_training_table WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.store_id,
       count(b.store_id) FILTER (WHERE b.company = a.company) AS own_stores,
       count(b.store_id) FILTER (WHERE b.company <> a.company) AS rival_stores
FROM p a LEFT JOIN p b ON a.store_id <> b.store_id AND 2 * 6371008.8 * asin(sqrt(least(1.0, power(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) <= 500
GROUP BY a.store_id
