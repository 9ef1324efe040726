"""Readers for input tables and raw text files, and storage for job results."""
