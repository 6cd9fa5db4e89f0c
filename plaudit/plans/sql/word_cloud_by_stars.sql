SELECT second_key AS stars, term, occurrences, term_rank, weight FROM word_clouds WHERE cloud = 'stars'
