-- uses: site_training_table
-- Competitor counts of neighbours already open and not closed on each store's opening date.
WITH p AS (SELECT * FROM site_training_table WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT a.store_id,
       count(b.store_id) FILTER (WHERE b.company = a.company) AS own_at_opening,
       count(b.store_id) FILTER (WHERE b.company <> a.company) AS rival_at_opening
FROM p a LEFT JOIN p b ON a.store_id <> b.store_id AND 2 * 6371008.8 * asin(sqrt(least(1.0, power(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) <= 500
     AND b.opened_on <= a.opened_on AND (b.closed_on IS NULL OR b.closed_on > a.opened_on)
GROUP BY a.store_id
