WITH samples AS (${country_observations})
SELECT test AS response, coalesce(n, 0) AS n, df, x AS h, p_value, p_value < 0.05 AS significant
FROM (${responses}) LEFT JOIN (${rank_analysis}) USING (test)
