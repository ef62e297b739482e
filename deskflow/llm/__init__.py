"""Operators that prepare training data for language models.

Each module holds one operator: a function from DataFrame to DataFrame with its
own parameters. ``queries`` applies them to the stored tables with production
settings.
"""
