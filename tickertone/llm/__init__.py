"""Text corpus preparation for language-model training: filtering, deduplication, mixing and output formats.

The operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Operators never read columns they do not
  document, regardless of name, and operators that filter or repeat documents return them unchanged.
- Null text is treated as empty. Texts are never truncated.
- Rows with a null id cannot be referenced in a result, so operators that compare or order rows drop them.
- Empty input produces an empty result with the usual schema.
- Intermediate results are stored under ``spark.checkpoint.dir`` and random values are derived from hashes, so
  jobs tolerate executor loss and retried tasks produce the same rows.

Nothing else in the library depends on this package.
"""
