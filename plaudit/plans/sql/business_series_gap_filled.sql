WITH counts AS (
    SELECT source, business_id, month_end, count(*) AS posts
    FROM all_posts SEMI JOIN businesses USING (business_id)
    WHERE month_end IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT source, business_id, min(month_end) AS earliest, max(month_end) AS latest, sum(posts) AS total
    FROM counts
    GROUP BY ALL
)
SELECT source, business_id, month_end, coalesce(posts, 0) AS posts, coalesce(posts, 0) / total AS share
FROM spans
JOIN all_months ON month_end BETWEEN earliest AND latest
LEFT JOIN counts USING (source, business_id, month_end)
