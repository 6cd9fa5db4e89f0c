SELECT * EXCLUDE (country) FROM labelled_corpus_by_country WHERE country = 'USA'
