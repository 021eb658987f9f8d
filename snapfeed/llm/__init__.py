"""Preparing text for training language models: cleaning, deduplicating, scoring and encoding.

Each module holds one operator (a function from DataFrame to DataFrame with its
own parameters) and the job that applies it to the landed tables.
"""
