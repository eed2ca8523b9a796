WITH measures AS (
    SELECT num_web_purchases, num_catalog_purchases, num_store_purchases, num_web_visits_month
    FROM campaign_customers
)
SELECT * FROM (${pairwise_correlations})
