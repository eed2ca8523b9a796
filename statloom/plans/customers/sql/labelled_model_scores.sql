SELECT complain, margin, predicted
FROM (${complaint_model_scores}) JOIN campaign_customers USING (id)
WHERE complain IN (0, 1)
