SELECT term, occurrences, term_rank, weight FROM word_clouds WHERE cloud = 'tips'
