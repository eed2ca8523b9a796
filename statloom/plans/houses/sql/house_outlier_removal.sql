WITH sales AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM house_sales),
stacked AS (${stacked_house_values})
SELECT * EXCLUDE row_id FROM sales
WHERE row_id NOT IN (
    SELECT row_id FROM stacked JOIN (${numeric_summary}) USING (column_name)
    WHERE (value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) IS NOT TRUE
)
