SELECT review_id, stars, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM (SELECT *, string_split(review, ' ') AS words FROM labelled_corpus WHERE review <> '')
