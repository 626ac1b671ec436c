"""Product search: text analysis, a persistent inverted index and BM25 ranking."""
