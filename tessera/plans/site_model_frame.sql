-- uses: site_training_table, site_ratios, hotspots_within, nearest_hotspot, competitor_counts
-- One model-ready row per store: format flag, ratios, logs, area features, spatial counts, label.
SELECT s.store_id, CASE WHEN s.format = 'convenience' THEN 1 ELSE 0 END AS is_convenience,
       r.people_per_store, r.competitive_pressure, r.day_night_gap,
       ln(1 + coalesce(s.rent, 0)) AS log_rent, ln(1 + coalesce(s.population, 0)) AS log_population,
       s.median_income, s.weekday_day, s.invoice_sales_index, h.hotspot_count, n.nearest_hotspot_m,
       c.own_stores, c.rival_stores, s.is_operating
FROM site_training_table s
LEFT JOIN site_ratios r USING (store_id)
LEFT JOIN hotspots_within h USING (store_id)
LEFT JOIN nearest_hotspot n USING (store_id)
LEFT JOIN competitor_counts c USING (store_id)
