WITH points AS (
    SELECT complain, min(income) OVER () AS income_low, max(income) OVER () - income_low AS income_span,
           min(total_spent) OVER () AS spend_low, max(total_spent) OVER () - spend_low AS spend_span,
           if(income_span = 0, 0, least(floor(50 * (income - income_low) / income_span), 49))::INTEGER AS income_bin,
           if(spend_span = 0, 0, least(50 * (total_spent - spend_low) // spend_span, 49))::INTEGER AS spend_bin
    FROM (${prepared_customers}) WHERE income IS NOT NULL AND complain IS NOT NULL
)
SELECT complain, income_bin, spend_bin, income_low + income_bin * income_span / 50 AS income_start,
       spend_low + spend_bin * spend_span / 50 AS spend_start, count(*) AS customers
FROM points
GROUP BY ALL
