"""Operators for preparing text corpora: filtering, near-duplicates, secrets, mixing, tokens.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
every operator to the tables of one folder.
"""
