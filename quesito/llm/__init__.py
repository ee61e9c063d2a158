"""Training-data preparation for language models: filtering, deduplication, scoring and encoding of documents."""
