"""Operators that prepare a large text corpus for language-model training.

Each module holds one operator over plain DataFrames: mixing sources, exact and
near-duplicate removal, quality scores and rules, token counts, packing and
host trust. ``jobs`` applies them to a folder of tables.
"""
