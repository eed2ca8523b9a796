WITH measures AS (SELECT * EXCLUDE (id, sale_date) FROM house_sales)
SELECT * FROM (${pairwise_correlations})
