SELECT column_name, total
FROM (
    SELECT coalesce(sum(COLUMNS('^(accepted_cmp.|response|num_deals_purchases)$')), 0)::BIGINT
    FROM campaign_customers
)
UNPIVOT (total FOR column_name IN (COLUMNS(*)))
