-- Churn rate by contract, internet type and service count, against a baseline level.
WITH cust AS (
  SELECT *, CASE WHEN churn = 'Yes' THEN 1 WHEN churn = 'No' THEN 0 END AS label,
         (coalesce(online_security = 'Yes', false)::INT + coalesce(online_backup = 'Yes', false)::INT
          + coalesce(device_protection = 'Yes', false)::INT + coalesce(tech_support = 'Yes', false)::INT
          + coalesce(streaming_tv = 'Yes', false)::INT + coalesce(streaming_movies = 'Yes', false)::INT) AS service_count
  FROM (SELECT DISTINCT * FROM subscribers)
),
stacked AS (
  SELECT 'contract' AS dimension, contract AS level, label FROM cust WHERE label IS NOT NULL
  UNION ALL SELECT 'internet_service', internet_service, label FROM cust WHERE label IS NOT NULL
  UNION ALL SELECT 'service_count', CAST(service_count AS VARCHAR), label FROM cust WHERE label IS NOT NULL
),
g AS (
  SELECT dimension, level, count(*) AS customers, sum(label)::BIGINT AS churned, sum(label) / count(*) AS churn_rate
  FROM stacked WHERE level IS NOT NULL GROUP BY dimension, level
),
b AS (
  SELECT dimension, churn_rate AS base FROM g
  WHERE (dimension = 'contract' AND level = 'Month-to-month') OR (dimension = 'internet_service' AND level = 'DSL')
     OR (dimension = 'service_count' AND level = '0')
)
SELECT g.dimension, g.level, g.customers, g.churned, g.churn_rate,
       CASE WHEN b.base <> 0 THEN g.churn_rate / b.base END AS rate_vs_baseline
FROM g LEFT JOIN b USING (dimension)
