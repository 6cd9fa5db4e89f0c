WITH scoped AS (
    SELECT unnest(['all', CASE gender WHEN 0 THEN 'female' WHEN 1 THEN 'male' ELSE 'unknown' END]) AS scope,
           true_class, predicted_class
    FROM baseline_predictions
    JOIN (SELECT DISTINCT review_id, user_id FROM reviews) USING (review_id)
    LEFT JOIN enrich_users USING (user_id)
)
SELECT scope, sum(size)::BIGINT AS examples, sum(correct) / sum(size) AS accuracy, count(*)::INTEGER AS classes,
       avg(correct / size) AS mean_class_accuracy
FROM (
    SELECT scope, true_class, count(*) AS size, count(*) FILTER (true_class = predicted_class) AS correct
    FROM scoped
    GROUP BY ALL
)
GROUP BY scope
