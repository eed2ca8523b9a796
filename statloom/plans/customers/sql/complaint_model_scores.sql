SELECT id, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS predicted
FROM (${reached_leaves})
GROUP BY id
