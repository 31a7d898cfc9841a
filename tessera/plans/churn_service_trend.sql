-- Least-squares line of group churn rate on service count, over groups with 1 to 6 services.
WITH cust AS (
  SELECT *, CASE WHEN churn = 'Yes' THEN 1 WHEN churn = 'No' THEN 0 END AS label,
         (coalesce(online_security = 'Yes', false)::INT + coalesce(online_backup = 'Yes', false)::INT
          + coalesce(device_protection = 'Yes', false)::INT + coalesce(tech_support = 'Yes', false)::INT
          + coalesce(streaming_tv = 'Yes', false)::INT + coalesce(streaming_movies = 'Yes', false)::INT) AS service_count
  FROM (SELECT DISTINCT * FROM subscribers)
),
g AS (SELECT service_count::DOUBLE AS x, avg(label) AS y FROM cust
      WHERE label IS NOT NULL AND service_count BETWEEN 1 AND 6 GROUP BY service_count)
SELECT count(*)::INT AS groups,
       CASE WHEN var_samp(x) > 0 THEN covar_samp(y, x) / var_samp(x) END AS slope,
       avg(y) - (CASE WHEN var_samp(x) > 0 THEN covar_samp(y, x) / var_samp(x) END) * avg(x) AS intercept,
       CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(y, x) * covar_samp(y, x) / (var_samp(x) * var_samp(y)) END AS r2
FROM g
