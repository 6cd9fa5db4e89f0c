WITH uses AS (
    SELECT text, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT text, string_split(normalised, ' ') AS words FROM text_words SEMI JOIN tips USING (text))
),
encoded AS (
    SELECT text, coalesce(list(word_id::INTEGER ORDER BY place) FILTER (word_id < 100000), []) AS ids,
           (count(*) FILTER (word <> '') - len(ids))::INTEGER AS dropped_words
    FROM uses LEFT JOIN vocabulary USING (word)
    GROUP BY text
)
SELECT user_id, business_id, text, ids, dropped_words FROM tips JOIN encoded USING (text)
