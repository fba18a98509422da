"""Clean, deduplicate, filter and tokenize text for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- each input row gives one output row, so duplicates are kept and empty input gives empty output;
- all other columns pass through, regardless of name, except that a result column replaces an
  input column of the same name;
- texts are never truncated, and a null text is treated as an empty string;
- results are independent of row order and partitioning.
"""
