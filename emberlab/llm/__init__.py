"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Document operators take a DataFrame with an integer `doc_id` and a string `text`, and share this contract:

- Each input row produces one output row. Other columns are never read; when an operator passes them through,
  result columns overwrite input columns of the same name.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with the same ID and text are one document, and each receives that document's result. Rows with the same
  ID but different texts are separate documents.
- Ties are broken by the smallest ID. Rows with a null ID cannot be ranked this way, so deduplication leaves them
  unchanged and excludes them from comparisons.
- Empty input produces an empty DataFrame with the usual output schema.

Packing, the conversation trie and hard negative mining have a different output grain and document their own rules.
"""
