SELECT review_id, place, word AS first_word, lead(word) OVER (PARTITION BY review_id ORDER BY place) AS second_word
FROM corpus_words
