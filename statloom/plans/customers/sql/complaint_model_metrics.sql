SELECT count(*) FILTER (complain = 1 AND predicted = 1) AS tp, count(*) FILTER (complain = 0 AND predicted = 1) AS fp,
       count(*) FILTER (complain = 1 AND predicted = 0) AS fn, count(*) FILTER (complain = 0 AND predicted = 0) AS tn,
       (tp + tn) / greatest(count(*), 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (sum(mid_rank * complain) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM (
    SELECT *, rank() OVER (ORDER BY margin) + (count(*) OVER (PARTITION BY margin) - 1) / 2 AS mid_rank
    FROM (${labelled_model_scores})
)
