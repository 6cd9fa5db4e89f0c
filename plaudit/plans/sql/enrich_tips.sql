SELECT user_id, business_id, text, day, month_end, word_count
FROM tips LEFT JOIN calendar USING (date) LEFT JOIN text_words USING (text)
