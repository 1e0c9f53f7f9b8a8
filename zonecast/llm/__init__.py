"""Jobs that prepare text for training language models.

Each module holds one operator on DataFrames of documents, conversations or
vectors; ``jobs`` applies them to a folder of tables.
"""
