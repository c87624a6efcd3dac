"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as empty, and texts are processed in full regardless of length;
- null ids sort last;
- there is one output row per input row, so an empty corpus produces an empty result;
- other columns are passed through, unless overwritten by an output column of the same name.

Nothing else in the library depends on this package.
"""
