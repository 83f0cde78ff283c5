"""Structured Streaming jobs. Each processes the available input and resumes where its last run stopped."""
