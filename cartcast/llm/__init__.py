"""Text preprocessing for language model training: filtering, deduplication, decontamination, mixing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and append their results as columns. An output
column overwrites an input column of the same name; all other columns pass through regardless of name. ``jobs`` applies
each operator to the tables in a directory. The rest of the library does not depend on this package.
"""
