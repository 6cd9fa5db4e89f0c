SELECT max_words, count(word) AS kept_words, count(vector) AS pretrained_words,
       coalesce(sum(occurrences), 0) / (SELECT sum(occurrences) FROM vocabulary) AS kept_share,
       coalesce(sum(occurrences) FILTER (vector IS NOT NULL), 0) / (SELECT sum(occurrences) FROM vocabulary)
           AS pretrained_share
FROM (SELECT unnest([100, 1000, 10000, 100000]) AS max_words)
LEFT JOIN vocabulary ON word_id < max_words
LEFT JOIN load_word_vectors USING (word)
GROUP BY max_words
