SELECT country, month_end,
       coalesce(max(share) FILTER (source = 'reviews' AND gender = 0), 0) AS female_review_share,
       coalesce(max(share) FILTER (source = 'reviews' AND gender = 1), 0) AS male_review_share,
       coalesce(max(share) FILTER (source = 'tips' AND gender = 0), 0) AS female_tip_share,
       coalesce(max(share) FILTER (source = 'tips' AND gender = 1), 0) AS male_tip_share
FROM (SELECT country, min(month_end) AS earliest, max(month_end) AS latest FROM cohort_activity_by_gender GROUP BY ALL)
JOIN all_months ON month_end BETWEEN earliest AND latest
LEFT JOIN cohort_activity_by_gender USING (country, month_end)
GROUP BY ALL
