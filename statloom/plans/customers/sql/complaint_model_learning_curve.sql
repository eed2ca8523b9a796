SELECT trees::INTEGER AS trees, avg(ln(1 + exp(margin)) - complain * margin) AS loss
FROM (
    SELECT complain, row_number() OVER in_order AS trees, sum(leaf_value) OVER in_order AS margin
    FROM (${reached_leaves}) JOIN campaign_customers USING (id)
    WHERE complain IN (0, 1)
    WINDOW in_order AS (PARTITION BY id ORDER BY tree_id)
)
GROUP BY trees
