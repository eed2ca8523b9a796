WITH RECURSIVE tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true) FROM complaint_trees
), inputs AS MATERIALIZED (
    SELECT customer, feature, value
    FROM (SELECT id AS customer, * EXCLUDE (education, marital_status, dt_customer) FROM campaign_customers)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE customer)))
), walks(customer, tree_id, place) AS (
    SELECT id, unnest((SELECT list(tree_id) FROM complaint_trees)), 0 FROM campaign_customers
    UNION ALL
    SELECT customer, tree_id, if(value >= threshold AND NOT isnan(value), right_child, left_child)
    FROM walks JOIN tree_nodes USING (tree_id, place) JOIN inputs USING (customer, feature)
)
SELECT customer AS id, tree_id, leaf_value
FROM walks JOIN tree_nodes USING (tree_id, place)
WHERE feature IS NULL
