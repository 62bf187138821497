"""Text corpus preparation for language model training: filtering, deduplication, scoring, search and tokenization.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Unless documented otherwise, they preserve
all input rows and columns and append their output columns, replacing any input column of the same name. Nothing
else in the library depends on this package.
"""
