-- In a chain of overlapping phrases the first, third and so on are merged.
WITH links AS (
    SELECT review_id, place, TRUE AS linked
    FROM (
        SELECT review_id, place, place - row_number() OVER (PARTITION BY review_id ORDER BY place) AS chain
        FROM corpus_pairs JOIN phrase_scores USING (first_word, second_word)
    )
    QUALIFY row_number() OVER (PARTITION BY review_id, chain ORDER BY place) % 2 = 1
)
SELECT review_id, coalesce(rtrim(string_agg(word || if(linked, '_', ' '), '' ORDER BY place), ' '), '') AS merged,
       count(linked)::INTEGER AS merges
FROM labelled_corpus LEFT JOIN corpus_words USING (review_id) LEFT JOIN links USING (review_id, place)
GROUP BY review_id
