-- uses: site_training_table
-- Distinct values per column, with high-cardinality text and leaky columns flagged for removal.
WITH c AS (
SELECT 'company' AS column_name, count(DISTINCT company) AS distinct_values, count(DISTINCT company) > 50 AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'format' AS column_name, count(DISTINCT format) AS distinct_values, count(DISTINCT format) > 50 AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'branch_name' AS column_name, count(DISTINCT branch_name) AS distinct_values, count(DISTINCT branch_name) > 50 AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'address' AS column_name, count(DISTINCT address) AS distinct_values, count(DISTINCT address) > 50 AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'opened_on' AS column_name, count(DISTINCT opened_on) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'closed_on' AS column_name, count(DISTINCT closed_on) AS distinct_values, false AS high_cardinality, true AS leaky FROM site_training_table
UNION ALL
SELECT 'lat' AS column_name, count(DISTINCT lat) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'lon' AS column_name, count(DISTINCT lon) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'county' AS column_name, count(DISTINCT county) AS distinct_values, count(DISTINCT county) > 50 AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'district' AS column_name, count(DISTINCT district) AS distinct_values, count(DISTINCT district) > 50 AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'village' AS column_name, count(DISTINCT village) AS distinct_values, count(DISTINCT village) > 50 AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'weekday_night' AS column_name, count(DISTINCT weekday_night) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'weekday_day' AS column_name, count(DISTINCT weekday_day) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'holiday_night' AS column_name, count(DISTINCT holiday_night) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'holiday_day' AS column_name, count(DISTINCT holiday_day) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'median_income' AS column_name, count(DISTINCT median_income) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'population' AS column_name, count(DISTINCT population) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'invoice_count_index' AS column_name, count(DISTINCT invoice_count_index) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'invoice_sales_index' AS column_name, count(DISTINCT invoice_sales_index) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
UNION ALL
SELECT 'rent' AS column_name, count(DISTINCT rent) AS distinct_values, false AS high_cardinality, false AS leaky FROM site_training_table
)
SELECT column_name, distinct_values, high_cardinality, leaky, high_cardinality OR leaky AS drop FROM c
