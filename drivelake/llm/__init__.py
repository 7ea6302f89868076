"""Text preprocessing for language model training: filtering, deduplication, formatting and tokenization.

Nothing else in the library depends on this package. Its operators follow these conventions:

- They take *documents*, rows with an integer ``doc_id`` and a ``text``, and return every row with
  additional columns. Other columns pass through, unless an added column of the same name replaces them.
- Null text is treated as an empty string. Texts are never truncated.
- When the earlier of two documents takes precedence, order is by ascending id. Rows with a null id sort
  last, in a deterministic order derived from their text. Duplicate rows count as one document, and each
  receives that document's result.
- Empty input produces an empty result with the same output schema.
"""
