-- One identity row per market visitor: first known source and device, last active shard date.
WITH market AS (
  SELECT DISTINCT * FROM web_events
  WHERE event_date BETWEEN '20201101' AND '20210131'
    AND geo.country = 'United States' AND user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id,
       coalesce((min({'t': event_timestamp, 'v': traffic_source}) FILTER (WHERE traffic_source IS NOT NULL)).v,
                'Unknown') AS traffic_source,
       coalesce((min({'t': event_timestamp, 'v': device_category}) FILTER (WHERE device_category IS NOT NULL)).v,
                'Unknown') AS device_category,
       CAST(strptime(max(event_date), '%Y%m%d') AS DATE) AS user_last_active_date
FROM market
GROUP BY user_pseudo_id
