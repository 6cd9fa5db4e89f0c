SELECT source, month_end, count(*) AS posts FROM all_posts WHERE month_end IS NOT NULL GROUP BY ALL
