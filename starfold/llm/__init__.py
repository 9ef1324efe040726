"""Corpus preprocessing for language-model training: extraction, filtering, deduplication, mixing and encoding.

Operators take and return DataFrames; `jobs` applies them to the tables in a data directory. Nothing
else in Starfold depends on this package.
"""
