-- For each viewed item, the five items of other categories that most of its viewers carted or bought.
WITH seen AS (
  SELECT user_pseudo_id AS visitor, event_name, unnest(items) AS i
  FROM web_events
  WHERE event_date BETWEEN '20201101' AND '20210131'
    AND geo.country = 'United States' AND user_pseudo_id IS NOT NULL
), named AS (
  SELECT visitor, event_name, coalesce(i.item_id, i.item_name) AS item, i.item_category AS label FROM seen
), categories AS (
  SELECT item, min(label) AS category FROM named WHERE item IS NOT NULL GROUP BY item HAVING min(label) IS NOT NULL
), pairs AS (
  SELECT v.item, c.item AS other, count(DISTINCT v.visitor) AS shared_visitors
  FROM named v JOIN named c ON v.visitor = c.visitor
  WHERE v.event_name = 'view_item' AND c.event_name IN ('add_to_cart', 'purchase')
  GROUP BY ALL
), ranked AS (
  SELECT p.*, a.category AS item_category, b.category AS recommended_category,
         row_number() OVER (PARTITION BY p.item ORDER BY shared_visitors DESC, other) AS place
  FROM pairs p JOIN categories a ON a.item = p.item JOIN categories b ON b.item = p.other
  WHERE a.category <> b.category
)
SELECT item, CAST(place AS INTEGER) AS rank, item_category, other AS recommended_item, recommended_category, shared_visitors,
       shared_visitors / (SELECT count(DISTINCT visitor) FROM named n WHERE n.item = r.item AND event_name = 'view_item') AS share
FROM ranked r
WHERE place <= 5
