"""Readers and writers for every storage format, and support for publishing completed outputs."""
