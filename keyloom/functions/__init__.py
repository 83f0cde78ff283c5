"""Column-level building blocks: key hashing and the CSV, JSON and binary encodings of a record."""
