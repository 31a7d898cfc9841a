-- Churn slope on monthly charge overall and per internet type, with reversals flagged.
WITH cust AS (
  SELECT *, CASE WHEN churn = 'Yes' THEN 1 WHEN churn = 'No' THEN 0 END AS label,
         (coalesce(online_security = 'Yes', false)::INT + coalesce(online_backup = 'Yes', false)::INT
          + coalesce(device_protection = 'Yes', false)::INT + coalesce(tech_support = 'Yes', false)::INT
          + coalesce(streaming_tv = 'Yes', false)::INT + coalesce(streaming_movies = 'Yes', false)::INT) AS service_count
  FROM (SELECT DISTINCT * FROM subscribers)
),
m AS (SELECT * FROM cust WHERE internet_service IN ('DSL', 'Fiber optic') AND label IS NOT NULL
      AND contract IS NOT NULL AND monthly_charges IS NOT NULL),
s AS (
  SELECT 'ALL' AS stratum, count(*) AS customers,
         CASE WHEN var_samp(monthly_charges) > 0 THEN 100 * covar_samp(label, monthly_charges) / var_samp(monthly_charges) END AS slope_per_100
  FROM m
  UNION ALL
  SELECT internet_service, count(*),
         CASE WHEN var_samp(monthly_charges) > 0 THEN 100 * covar_samp(label, monthly_charges) / var_samp(monthly_charges) END
  FROM m GROUP BY internet_service
)
SELECT s.stratum, s.customers, s.slope_per_100,
       CASE WHEN s.stratum = 'ALL' OR s.slope_per_100 IS NULL OR a.slope_per_100 IS NULL
                 OR s.slope_per_100 = 0 OR a.slope_per_100 = 0 THEN NULL
            ELSE sign(s.slope_per_100) <> sign(a.slope_per_100) END AS reversed
FROM s CROSS JOIN (SELECT slope_per_100 FROM s WHERE stratum = 'ALL') a
