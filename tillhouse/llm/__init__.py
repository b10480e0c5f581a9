"""Text corpus preprocessing for LLM training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Filters preserve all input columns; reports read only these two. Every operator returns an empty
result for empty input. The rest of the library does not depend on this package.
"""
