SELECT id, complain,
       count(*) OVER () / (count(DISTINCT complain) OVER () * count(*) OVER class) AS balanced_weight,
       if(complain = 0, 1, count(*) FILTER (complain = 0) OVER () / count(*) OVER class) AS positive_weight
FROM campaign_customers
WHERE complain IN (0, 1)
WINDOW class AS (PARTITION BY complain)
