"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, a corpus is a DataFrame with an integer `doc_id` column and a `text` column, and:

- other columns are ignored or passed through, regardless of their names;
- null text is treated as empty, and texts are never truncated;
- a document is identified by its id and text, so rows that duplicate both get the same result;
- "earlier" means a smaller id, with null ids sorted last;
- an empty corpus produces an empty result.

Words, lines and passages are compared by their 64-bit hashes.
"""
