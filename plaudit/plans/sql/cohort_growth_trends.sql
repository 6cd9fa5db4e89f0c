WITH spans AS (
    SELECT source, country, min(month_end) AS earliest, max(month_end) AS latest FROM cohort_activity GROUP BY ALL
),
filled AS (
    SELECT source, country, month_end, coalesce(posts, 0) AS posts
    FROM spans
    JOIN all_months ON month_end BETWEEN earliest AND latest
    LEFT JOIN cohort_activity USING (source, country, month_end)
)
SELECT *, (sum(posts) OVER series)::BIGINT AS cumulative_posts,
       (posts - lag(posts) OVER series) / nullif(lag(posts) OVER series, 0) AS month_growth,
       (posts - lag(posts, 12) OVER series) / nullif(lag(posts, 12) OVER series, 0) AS year_growth
FROM filled
WINDOW series AS (PARTITION BY source, country ORDER BY month_end)
