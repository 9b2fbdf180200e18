"""Jobs that turn raw text collections into training data for language models.

Each module holds one operator and the job that applies it to a folder of
tables.  Nothing outside this package imports it.
"""
