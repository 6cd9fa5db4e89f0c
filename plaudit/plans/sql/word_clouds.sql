SELECT cloud, first_key, second_key, term, count(*) AS occurrences,
       (row_number() OVER commonest)::INTEGER AS term_rank, occurrences / first(occurrences) OVER commonest AS weight
FROM cloud_terms
GROUP BY cloud, first_key, second_key, term
WINDOW commonest AS (PARTITION BY cloud, first_key, second_key ORDER BY occurrences DESC, term)
QUALIFY term_rank <= 200
