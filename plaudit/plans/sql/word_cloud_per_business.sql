SELECT first_key AS business_id, term, occurrences, term_rank, weight FROM word_clouds WHERE cloud = 'business'
