SELECT first_key AS country, second_key::INTEGER AS gender, term, occurrences, term_rank, weight
FROM word_clouds
WHERE cloud = 'country_gender'
