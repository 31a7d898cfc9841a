-- uses: site_training_table, competitor_counts
-- People per store, competitive pressure and day-night footfall gap per store.
SELECT s.store_id,
       s.population / (1 + c.own_stores + c.rival_stores) AS people_per_store,
       c.rival_stores / (1 + c.own_stores) AS competitive_pressure,
       s.weekday_day - s.weekday_night AS day_night_gap
FROM site_training_table s LEFT JOIN competitor_counts c USING (store_id)
