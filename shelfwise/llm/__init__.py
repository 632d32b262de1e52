"""Training-data operators: extraction, filtering, deduplication, search, tokens and packing.

Each module holds one operator with a DataFrame interface; ``jobs`` applies them to the
stored tables. Nothing else in the library imports this package.
"""
