WITH stored AS (SELECT DISTINCT * FROM reviews),
arrived AS (SELECT review_id, user_id, business_id, date, stars, text FROM delivered WHERE kind = 'review'),
edits AS (SELECT * FROM arrived EXCEPT SELECT * FROM stored)
SELECT review_id, user_id, business_id, date, stars, text, month_end, word_count, outcome
FROM (
    SELECT *, if(review_id IN (SELECT review_id FROM stored), 'updated', 'inserted') AS outcome FROM edits
    UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN edits USING (review_id)
)
LEFT JOIN calendar USING (date)
LEFT JOIN text_words USING (text)
