"""LLM data preparation: text extraction, filtering, deduplication, packing and search."""
