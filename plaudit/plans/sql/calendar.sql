-- Every date text in the tables with the day that it names, or null.
SELECT date, day, last_day(day) AS month_end
FROM (
    SELECT date,
           CASE WHEN date LIKE '0000%' THEN NULL
                WHEN regexp_full_match(date, '\d{4}-\d\d') THEN try_cast(date || '-01' AS DATE)
                WHEN regexp_full_match(date, '(?s)\d{4}-\d\d-\d\d([ T].*)?') THEN try_cast(left(date, 10) AS DATE)
           END AS day
    FROM (
        SELECT date FROM reviews
        UNION SELECT date FROM tips
        UNION SELECT member_since FROM users
        UNION SELECT unnest([record ->> 'date', record ->> 'member_since']) FROM dump_objects
    )
)
