SELECT word, occurrences, vector FROM vocabulary JOIN load_word_vectors USING (word)
