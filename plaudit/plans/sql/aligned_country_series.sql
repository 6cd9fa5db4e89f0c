WITH series AS (SELECT * FROM cohort_activity WHERE country IN ('USA', 'UK', 'CAN', 'DEU'))
SELECT source, month_end,
       coalesce(max(share) FILTER (country = 'USA'), 0) AS usa_share,
       coalesce(max(share) FILTER (country = 'UK'), 0) AS uk_share,
       coalesce(max(share) FILTER (country = 'CAN'), 0) AS can_share,
       coalesce(max(share) FILTER (country = 'DEU'), 0) AS deu_share
FROM (SELECT source, min(month_end) AS earliest, max(month_end) AS latest FROM series GROUP BY ALL)
JOIN all_months ON month_end BETWEEN earliest AND latest
LEFT JOIN series USING (source, month_end)
GROUP BY ALL
