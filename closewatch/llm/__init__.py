"""Operators that prepare a text corpus for language-model training.

They take a DataFrame with a `text` column and follow these conventions unless noted otherwise:

- Null text is treated as an empty string, and texts are processed in full regardless of length.
- Each input row yields one output row, so duplicates are preserved and empty input stays empty.
- `keep` lists the passthrough columns, whose nulls are preserved. Other columns are never read,
  regardless of name. On a name collision, the result column replaces the passthrough column.
- Intermediate tables are written to `spark.checkpoint.dir` and survive executor loss.

Nothing else in the library depends on this subpackage.
"""
