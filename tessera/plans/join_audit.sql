-- Per lookup: rows, distinct and duplicate keys, matched stores and the row count of a plain join.
SELECT 'area_fixes' AS lookup, (SELECT count(*) FROM area_fixes) AS lookup_rows,
       (SELECT count(*) FROM (SELECT lat, lon FROM area_fixes WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT lat, lon FROM area_fixes WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE k.n IS NOT NULL) AS stores_matched,
       count(*) FILTER (WHERE k.n IS NULL) AS stores_unmatched,
       coalesce(sum(k.n), 0)::BIGINT AS join_rows
FROM stores s LEFT JOIN (SELECT lat, lon, count(*) AS n FROM area_fixes WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL) k ON s.lat = k.lat AND s.lon = k.lon
UNION ALL
SELECT 'footfall' AS lookup, (SELECT count(*) FROM footfall) AS lookup_rows,
       (SELECT count(*) FROM (SELECT county, town FROM footfall WHERE county IS NOT NULL AND town IS NOT NULL GROUP BY ALL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT county, town FROM footfall WHERE county IS NOT NULL AND town IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE k.n IS NOT NULL) AS stores_matched,
       count(*) FILTER (WHERE k.n IS NULL) AS stores_unmatched,
       coalesce(sum(k.n), 0)::BIGINT AS join_rows
FROM stores s LEFT JOIN (SELECT county, town, count(*) AS n FROM footfall WHERE county IS NOT NULL AND town IS NOT NULL GROUP BY ALL) k ON s.county = k.county AND s.district = k.town
UNION ALL
SELECT 'village_income' AS lookup, (SELECT count(*) FROM village_income) AS lookup_rows,
       (SELECT count(*) FROM (SELECT town, village FROM village_income WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT town, village FROM village_income WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE k.n IS NOT NULL) AS stores_matched,
       count(*) FILTER (WHERE k.n IS NULL) AS stores_unmatched,
       coalesce(sum(k.n), 0)::BIGINT AS join_rows
FROM stores s LEFT JOIN (SELECT town, village, count(*) AS n FROM village_income WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL) k ON s.district = k.town AND s.village = k.village
UNION ALL
SELECT 'village_population' AS lookup, (SELECT count(*) FROM village_population) AS lookup_rows,
       (SELECT count(*) FROM (SELECT town, village FROM village_population WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT town, village FROM village_population WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE k.n IS NOT NULL) AS stores_matched,
       count(*) FILTER (WHERE k.n IS NULL) AS stores_unmatched,
       coalesce(sum(k.n), 0)::BIGINT AS join_rows
FROM stores s LEFT JOIN (SELECT town, village, count(*) AS n FROM village_population WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL) k ON s.district = k.town AND s.village = k.village
UNION ALL
SELECT 'village_spend' AS lookup, (SELECT count(*) FROM village_spend) AS lookup_rows,
       (SELECT count(*) FROM (SELECT town, village FROM village_spend WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT town, village FROM village_spend WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE k.n IS NOT NULL) AS stores_matched,
       count(*) FILTER (WHERE k.n IS NULL) AS stores_unmatched,
       coalesce(sum(k.n), 0)::BIGINT AS join_rows
FROM stores s LEFT JOIN (SELECT town, village, count(*) AS n FROM village_spend WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL) k ON s.district = k.town AND s.village = k.village
UNION ALL
SELECT 'store_geocodes' AS lookup, (SELECT count(*) FROM store_geocodes) AS lookup_rows,
       (SELECT count(*) FROM (SELECT branch_name, approved_on FROM store_geocodes WHERE branch_name IS NOT NULL AND approved_on IS NOT NULL GROUP BY ALL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT branch_name, approved_on FROM store_geocodes WHERE branch_name IS NOT NULL AND approved_on IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE k.n IS NOT NULL) AS stores_matched,
       count(*) FILTER (WHERE k.n IS NULL) AS stores_unmatched,
       coalesce(sum(k.n), 0)::BIGINT AS join_rows
FROM stores s LEFT JOIN (SELECT branch_name, approved_on, count(*) AS n FROM store_geocodes WHERE branch_name IS NOT NULL AND approved_on IS NOT NULL GROUP BY ALL) k ON s.branch_name = k.branch_name AND s.opened_on = k.approved_on
UNION ALL
SELECT 'rent_listings' AS lookup, (SELECT count(*) FROM rent_listings) AS lookup_rows,
       (SELECT count(*) FROM (SELECT town, village FROM rent_listings WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT town, village FROM rent_listings WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE k.n IS NOT NULL) AS stores_matched,
       count(*) FILTER (WHERE k.n IS NULL) AS stores_unmatched,
       coalesce(sum(k.n), 0)::BIGINT AS join_rows
FROM stores s LEFT JOIN (SELECT town, village, count(*) AS n FROM rent_listings WHERE town IS NOT NULL AND village IS NOT NULL GROUP BY ALL) k ON s.district = k.town AND s.village = k.village
