"""Operators that prepare text for training language models: quality, duplicates,
mixing, formatting, secrets and tokens.  Nothing else in the library imports them."""
