SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY occurrences DESC, word) AS word_id
FROM corpus_words
WHERE stars BETWEEN 1 AND 5
GROUP BY word
