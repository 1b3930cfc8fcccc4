"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` and ``text`` columns and accept any additional columns.
A column added by an operator replaces any input column of the same name; all others pass through.
Executors require numpy, pyarrow, pandas, xxhash and tokenizers.
"""
