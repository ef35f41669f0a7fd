"""Column-level building blocks: parsing, text, vectors, hashing and statistics."""
