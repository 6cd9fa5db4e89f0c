"""Models trained on the corpus: word vectors and rating classifiers."""
