WITH enriched AS (
    SELECT kind, month_end, word_count, gender
    FROM load_dump
    LEFT JOIN calendar ON calendar.date = coalesce(load_dump.date, member_since)
    LEFT JOIN text_words USING (text)
    LEFT JOIN name_genders USING (name)
    WHERE status = 'ok'
),
views(view_name, shows) AS (
    VALUES ('users', 'user'), ('known_gender_users', 'user'),
           ('reviews', 'review'), ('tips', 'tip'), ('business', 'business')
)
SELECT view_name, count(kind) AS row_count, min(month_end) AS first_month, max(month_end) AS last_month,
       CASE WHEN shows IN ('review', 'tip') THEN coalesce(sum(word_count), 0)::BIGINT END AS total_words,
       CASE WHEN shows = 'user' THEN count(*) FILTER (gender = 1) END AS male_count
FROM views LEFT JOIN enriched ON kind = shows AND (view_name <> 'known_gender_users' OR gender < 2)
GROUP BY view_name, shows
