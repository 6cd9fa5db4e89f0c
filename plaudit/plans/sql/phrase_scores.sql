WITH words AS (SELECT word, count(*) AS uses FROM corpus_words GROUP BY ALL),
pairs AS (
    SELECT first_word, second_word, count(*) AS pair_count FROM corpus_pairs WHERE second_word IS NOT NULL GROUP BY ALL
)
SELECT pairs.*, a.uses AS first_count, b.uses AS second_count,
       (pair_count - 5) * ((SELECT count(*) FROM words) + (SELECT count(*) FROM pairs)) / (a.uses * b.uses) AS score
FROM pairs JOIN words AS a ON a.word = first_word JOIN words AS b ON b.word = second_word
WHERE score > 10
