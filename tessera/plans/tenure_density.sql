-- Gaussian kernel density of tenure (bandwidth 3) per churn label on months 0 to 72.
WITH cust AS (
  SELECT *, CASE WHEN churn = 'Yes' THEN 1 WHEN churn = 'No' THEN 0 END AS label,
         (coalesce(online_security = 'Yes', false)::INT + coalesce(online_backup = 'Yes', false)::INT
          + coalesce(device_protection = 'Yes', false)::INT + coalesce(tech_support = 'Yes', false)::INT
          + coalesce(streaming_tv = 'Yes', false)::INT + coalesce(streaming_movies = 'Yes', false)::INT) AS service_count
  FROM (SELECT DISTINCT * FROM subscribers)
),
r AS (SELECT label AS churn_flag, tenure FROM cust WHERE label IS NOT NULL AND tenure IS NOT NULL),
n AS (SELECT churn_flag, count(*) AS n FROM r GROUP BY churn_flag),
grid AS (SELECT range::INT AS grid FROM range(0, 73))
SELECT r.churn_flag, grid.grid,
       sum(exp(-0.5 * power((grid.grid - r.tenure) / 3.0, 2)) / sqrt(2 * pi())) / (any_value(n.n) * 3.0) AS density
FROM r JOIN n USING (churn_flag), grid
GROUP BY r.churn_flag, grid.grid
