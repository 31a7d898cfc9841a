-- Tenure in six-month bands (the last band open-ended from 66) per churn label.
WITH cust AS (
  SELECT *, CASE WHEN churn = 'Yes' THEN 1 WHEN churn = 'No' THEN 0 END AS label,
         (coalesce(online_security = 'Yes', false)::INT + coalesce(online_backup = 'Yes', false)::INT
          + coalesce(device_protection = 'Yes', false)::INT + coalesce(tech_support = 'Yes', false)::INT
          + coalesce(streaming_tv = 'Yes', false)::INT + coalesce(streaming_movies = 'Yes', false)::INT) AS service_count
  FROM (SELECT DISTINCT * FROM subscribers)
),
r AS (SELECT label AS churn_flag, least(6 * (tenure // 6), 66)::INT AS band_start FROM cust
      WHERE label IS NOT NULL AND tenure IS NOT NULL)
SELECT churn_flag, band_start, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY churn_flag) AS share
FROM r GROUP BY churn_flag, band_start
