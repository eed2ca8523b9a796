-- The added row of nulls makes every column appear even when the table is empty.
WITH stacked AS (
    FROM (${typed_lines} UNION ALL BY NAME SELECT NULL AS price)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (quantity, price, customer_id))
)
${numeric_summary}
