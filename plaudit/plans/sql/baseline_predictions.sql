SELECT review_id,
       [(1 + coalesce(tally[s], 0) - (s = stars)::INTEGER) / (4 + total) FOR s IN [1, 2, 3, 4, 5]] AS scores,
       (stars - 1)::INTEGER AS true_class, list_position(scores, list_max(scores)) - 1 AS predicted_class
FROM (
    SELECT *, histogram(stars) OVER same_business AS tally, count(*) OVER same_business AS total
    FROM (SELECT DISTINCT review_id, business_id, stars FROM reviews)
    WHERE stars BETWEEN 1 AND 5 AND business_id IS NOT NULL
    WINDOW same_business AS (PARTITION BY business_id)
)
