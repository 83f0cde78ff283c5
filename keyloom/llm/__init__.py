"""Text corpus preparation for language model training: extraction, cleaning, scoring, search and mixing.

Nothing else in the library depends on this subpackage.
"""
