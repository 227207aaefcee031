"""Question text processing: keyword extraction, lemmatization, embeddings and themes."""
