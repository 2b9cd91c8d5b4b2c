"""Operators that turn a table of documents into training data for language models.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- texts are processed without truncation, and null text is treated as empty;
- duplicate rows and rows with null or duplicate IDs are processed as regular documents;
- empty input produces an empty result with the usual schema;
- other columns are never read, and are overwritten if their name matches an output column.
"""
