"""Text preparation for language-model training data: cleaning, deduplication, mixing and encoding."""
