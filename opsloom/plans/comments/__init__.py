"""Order comment pipelines: sentiment analysis, summarisation, translation, a vector store and retrieval-augmented generation."""
