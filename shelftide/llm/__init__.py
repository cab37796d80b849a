"""Operators that turn a web corpus into training data for language models.

All operators follow these conventions, in addition to those in their own docstrings:

- Null text is treated as empty, and text is never truncated. Long texts are processed in
  chunks, so a task holds only the text and a few arrays with one number per word.
  Invalid UTF-8 bytes are treated as U+FFFD.
- Operators that score or classify documents return all input rows, including duplicates, with their
  output columns added. These overwrite input columns of the same name; all others pass through unchanged.
- Empty input produces an empty result with the same schema.
- Reused intermediate results are written to the session's checkpoint directory, and all
  randomness is hash-based, so results are deterministic even after executor loss.
"""
