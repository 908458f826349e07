"""Text corpus preparation: deduplication, filtering, extraction and tokenization."""
