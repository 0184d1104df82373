"""Training-data preparation on Spark: language and quality scores, near-duplicates, personal data, tokens, packing, search."""
