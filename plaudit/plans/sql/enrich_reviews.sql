SELECT review_id, user_id, business_id, stars, day, month_end, word_count
FROM reviews LEFT JOIN calendar USING (date) LEFT JOIN text_words USING (text)
