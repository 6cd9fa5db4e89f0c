WITH classes AS (
    SELECT list(DISTINCT class) AS seen
    FROM (SELECT unnest([true_class, predicted_class]) AS class FROM baseline_predictions)
)
SELECT true_class, predicted_class, count(review_id) AS examples
FROM (SELECT true_class, unnest(seen) AS predicted_class FROM (SELECT unnest(seen) AS true_class, seen FROM classes))
LEFT JOIN baseline_predictions USING (true_class, predicted_class)
GROUP BY ALL
