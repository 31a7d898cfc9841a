-- uses: site_model_frame
-- Standardised mean difference and pooled t of each site feature, operating against closed stores.
WITH m AS (
SELECT 'is_convenience' AS feature,
       count(is_convenience) FILTER (WHERE is_operating = 1) AS n1, avg(is_convenience) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(is_convenience) FILTER (WHERE is_operating = 1) AS v1,
       count(is_convenience) FILTER (WHERE is_operating = 0) AS n0, avg(is_convenience) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(is_convenience) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'people_per_store' AS feature,
       count(people_per_store) FILTER (WHERE is_operating = 1) AS n1, avg(people_per_store) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(people_per_store) FILTER (WHERE is_operating = 1) AS v1,
       count(people_per_store) FILTER (WHERE is_operating = 0) AS n0, avg(people_per_store) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(people_per_store) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'competitive_pressure' AS feature,
       count(competitive_pressure) FILTER (WHERE is_operating = 1) AS n1, avg(competitive_pressure) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(competitive_pressure) FILTER (WHERE is_operating = 1) AS v1,
       count(competitive_pressure) FILTER (WHERE is_operating = 0) AS n0, avg(competitive_pressure) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(competitive_pressure) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'day_night_gap' AS feature,
       count(day_night_gap) FILTER (WHERE is_operating = 1) AS n1, avg(day_night_gap) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(day_night_gap) FILTER (WHERE is_operating = 1) AS v1,
       count(day_night_gap) FILTER (WHERE is_operating = 0) AS n0, avg(day_night_gap) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(day_night_gap) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'log_rent' AS feature,
       count(log_rent) FILTER (WHERE is_operating = 1) AS n1, avg(log_rent) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(log_rent) FILTER (WHERE is_operating = 1) AS v1,
       count(log_rent) FILTER (WHERE is_operating = 0) AS n0, avg(log_rent) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(log_rent) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'log_population' AS feature,
       count(log_population) FILTER (WHERE is_operating = 1) AS n1, avg(log_population) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(log_population) FILTER (WHERE is_operating = 1) AS v1,
       count(log_population) FILTER (WHERE is_operating = 0) AS n0, avg(log_population) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(log_population) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'median_income' AS feature,
       count(median_income) FILTER (WHERE is_operating = 1) AS n1, avg(median_income) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(median_income) FILTER (WHERE is_operating = 1) AS v1,
       count(median_income) FILTER (WHERE is_operating = 0) AS n0, avg(median_income) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(median_income) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'weekday_day' AS feature,
       count(weekday_day) FILTER (WHERE is_operating = 1) AS n1, avg(weekday_day) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(weekday_day) FILTER (WHERE is_operating = 1) AS v1,
       count(weekday_day) FILTER (WHERE is_operating = 0) AS n0, avg(weekday_day) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(weekday_day) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'invoice_sales_index' AS feature,
       count(invoice_sales_index) FILTER (WHERE is_operating = 1) AS n1, avg(invoice_sales_index) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(invoice_sales_index) FILTER (WHERE is_operating = 1) AS v1,
       count(invoice_sales_index) FILTER (WHERE is_operating = 0) AS n0, avg(invoice_sales_index) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(invoice_sales_index) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'hotspot_count' AS feature,
       count(hotspot_count) FILTER (WHERE is_operating = 1) AS n1, avg(hotspot_count) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(hotspot_count) FILTER (WHERE is_operating = 1) AS v1,
       count(hotspot_count) FILTER (WHERE is_operating = 0) AS n0, avg(hotspot_count) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(hotspot_count) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'nearest_hotspot_m' AS feature,
       count(nearest_hotspot_m) FILTER (WHERE is_operating = 1) AS n1, avg(nearest_hotspot_m) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(nearest_hotspot_m) FILTER (WHERE is_operating = 1) AS v1,
       count(nearest_hotspot_m) FILTER (WHERE is_operating = 0) AS n0, avg(nearest_hotspot_m) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(nearest_hotspot_m) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'own_stores' AS feature,
       count(own_stores) FILTER (WHERE is_operating = 1) AS n1, avg(own_stores) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(own_stores) FILTER (WHERE is_operating = 1) AS v1,
       count(own_stores) FILTER (WHERE is_operating = 0) AS n0, avg(own_stores) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(own_stores) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
UNION ALL
SELECT 'rival_stores' AS feature,
       count(rival_stores) FILTER (WHERE is_operating = 1) AS n1, avg(rival_stores) FILTER (WHERE is_operating = 1) AS m1,
       var_samp(rival_stores) FILTER (WHERE is_operating = 1) AS v1,
       count(rival_stores) FILTER (WHERE is_operating = 0) AS n0, avg(rival_stores) FILTER (WHERE is_operating = 0) AS m0,
       var_samp(rival_stores) FILTER (WHERE is_operating = 0) AS v0
FROM site_model_frame
),
p AS (SELECT *, CASE WHEN n1 + n0 - 2 > 0 THEN ((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2) END AS s2 FROM m)
SELECT feature, n1 AS n_open, m1 AS mean_open, n0 AS n_closed, m0 AS mean_closed,
       CASE WHEN s2 > 0 THEN (m1 - m0) / sqrt(s2) END AS smd,
       CASE WHEN s2 > 0 THEN (m1 - m0) / sqrt(s2 * (1.0 / n1 + 1.0 / n0)) END AS t
FROM p
