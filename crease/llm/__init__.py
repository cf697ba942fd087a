"""Preparing raw web text for language-model training: extraction, filters, dedup, tokens.

Each module holds one operator with its own general interface and, at its end,
the job that applies it to the tables of a folder.
"""
