-- The added row of nulls makes every column appear even when the table is empty.
WITH sales AS (SELECT * FROM house_sales UNION ALL BY NAME SELECT 0 AS row_id),
stacked AS (${stacked_house_values})
${numeric_summary}
