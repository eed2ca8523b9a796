SELECT complain, count(*) AS customers,
       round_even(count(*) / sum(count(*)) OVER () * 100 * 100, 0) / 100 AS percentage
FROM campaign_customers
WHERE complain IS NOT NULL
GROUP BY complain
