-- Visitors reaching each funnel stage (that stage and every earlier one), with conversion rates.
WITH market AS (
  SELECT * FROM web_events
  WHERE event_date BETWEEN '20201101' AND '20210131'
    AND geo.country = 'United States' AND user_pseudo_id IS NOT NULL
),
v AS (
  SELECT user_pseudo_id,
         bool_or(event_name = 'view_item') AS s2, bool_or(event_name = 'add_to_cart') AS s3,
         bool_or(event_name = 'begin_checkout') AS s4, bool_or(event_name = 'purchase') AS s5
  FROM market GROUP BY user_pseudo_id
),
c AS (
  SELECT count(*) AS n1, count(*) FILTER (WHERE s2) AS n2, count(*) FILTER (WHERE s2 AND s3) AS n3,
         count(*) FILTER (WHERE s2 AND s3 AND s4) AS n4, count(*) FILTER (WHERE s2 AND s3 AND s4 AND s5) AS n5
  FROM v
),
stages AS (
  SELECT 'visit' AS stage, 1 AS stage_order, n1 AS visitors, NULL AS prev, n1 AS base FROM c
  UNION ALL SELECT 'view_item', 2, n2, n1, n1 FROM c
  UNION ALL SELECT 'add_to_cart', 3, n3, n2, n1 FROM c
  UNION ALL SELECT 'begin_checkout', 4, n4, n3, n1 FROM c
  UNION ALL SELECT 'purchase', 5, n5, n4, n1 FROM c
)
SELECT stage, stage_order, visitors,
       CASE WHEN prev > 0 THEN visitors / prev END AS step_conversion,
       CASE WHEN base > 0 THEN visitors / base END AS overall_conversion,
       1 - CASE WHEN prev > 0 THEN visitors / prev END AS abandonment
FROM stages
