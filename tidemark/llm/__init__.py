"""Training-data operators: deduplication, scoring, mixing, tokenising, scanning and search."""
