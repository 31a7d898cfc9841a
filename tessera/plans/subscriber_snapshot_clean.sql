-- Cleaned subscriber snapshot: one row per customer with a usable churn value.
WITH cust AS (
  SELECT *, CASE WHEN churn = 'Yes' THEN 1 WHEN churn = 'No' THEN 0 END AS label,
         (coalesce(online_security = 'Yes', false)::INT + coalesce(online_backup = 'Yes', false)::INT
          + coalesce(device_protection = 'Yes', false)::INT + coalesce(tech_support = 'Yes', false)::INT
          + coalesce(streaming_tv = 'Yes', false)::INT + coalesce(streaming_movies = 'Yes', false)::INT) AS service_count
  FROM (SELECT DISTINCT * FROM subscribers)
)
SELECT customer_id, tenure, contract, internet_service, monthly_charges,
       CASE WHEN regexp_matches(total_charges, '^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN TRY_CAST(total_charges AS DOUBLE) END AS total_charges, service_count, label AS churn_flag
FROM cust WHERE label IS NOT NULL
