-- Traffic and purchase revenue per country over distinct in-range rows, with shares.
WITH rows_ AS (
  SELECT DISTINCT * FROM web_events
  WHERE event_date BETWEEN '20201101' AND '20210131' AND user_pseudo_id IS NOT NULL
),
per_country AS (
  SELECT geo.country AS country, count(DISTINCT user_pseudo_id) AS visitors, count(*) AS events,
         coalesce(sum(CASE WHEN event_name = 'purchase' THEN coalesce(ecommerce.purchase_revenue_in_usd, 0) END), 0)
           AS revenue
  FROM rows_ GROUP BY geo.country
)
SELECT country, visitors, events, revenue,
       visitors / sum(visitors) OVER () AS visitor_share,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS revenue_share
FROM per_country
