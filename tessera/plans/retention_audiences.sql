-- Current subscribers matching each of the four retention campaign rules.
WITH cust AS (
  SELECT *, CASE WHEN churn = 'Yes' THEN 1 WHEN churn = 'No' THEN 0 END AS label,
         (coalesce(online_security = 'Yes', false)::INT + coalesce(online_backup = 'Yes', false)::INT
          + coalesce(device_protection = 'Yes', false)::INT + coalesce(tech_support = 'Yes', false)::INT
          + coalesce(streaming_tv = 'Yes', false)::INT + coalesce(streaming_movies = 'Yes', false)::INT) AS service_count
  FROM (SELECT DISTINCT * FROM subscribers)
),
c AS (SELECT * FROM cust WHERE label = 0)
SELECT customer_id, 'early_retention' AS audience FROM c WHERE tenure BETWEEN 0 AND 6
UNION ALL SELECT customer_id, 'service_bundle' FROM c
  WHERE contract = 'Month-to-month' AND internet_service <> 'No' AND service_count < 6
UNION ALL SELECT customer_id, 'contract_upgrade' FROM c WHERE contract = 'Month-to-month'
UNION ALL SELECT customer_id, 'fibre_quality' FROM c WHERE internet_service = 'Fiber optic'
