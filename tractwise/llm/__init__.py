"""Operators that prepare a text corpus for language model training. The rest of the library doesn't depend on them.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

- Every input row is returned exactly once, with its columns. Output columns overwrite input columns of the same name,
  and extra input columns don't affect the result.
- Null text is treated as an empty string. Text is never truncated.
- IDs may be null or duplicated. Each row is a separate document, so a repeated row counts as an exact duplicate.
- Empty input produces an empty result with the usual schema.
"""
