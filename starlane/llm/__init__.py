"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization.

Operators take a DataFrame of documents with a `text` column and return the same rows with result
columns added. Operators that compare documents or train on labels also read an integer `doc_id`.
Unless documented otherwise:

- each input row produces one output row, including duplicates, and empty input gives empty output;
- null text is treated as an empty string, and text is never truncated;
- all other columns pass through unchanged, regardless of their names and values, except that a
  result column replaces an input column of the same name.
"""
