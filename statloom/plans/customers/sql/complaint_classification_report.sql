WITH classes AS (
    SELECT label::VARCHAR AS entry, count(*) FILTER (complain = predicted) AS hits,
           count(*) FILTER (complain = label) AS support, count(*) FILTER (predicted = label) AS calls,
           hits / greatest(calls, 1) AS precision_score, hits / greatest(support, 1) AS recall_score,
           2 * hits / (support + calls) AS f1
    FROM (SELECT *, unnest(list_distinct([complain, predicted])) AS label FROM (${labelled_model_scores}))
    GROUP BY label
)
SELECT entry, precision_score, recall_score, f1, support FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes HAVING count(*) > 0
