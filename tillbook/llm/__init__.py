"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenisation and search.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Reporting operators return ``doc_id`` plus their own
output columns and ignore all others. Operators that filter or rewrite documents preserve all input columns, regardless
of name. Empty input produces an empty result with the usual schema.
"""
