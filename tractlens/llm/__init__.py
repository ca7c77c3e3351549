"""Text corpus preparation for language-model training.

Each operator has its own module and takes and returns DataFrames; :mod:`tractlens.llm.jobs` applies
them to the tables in a data directory. Nothing else in the library depends on this package.

Operators read only the columns they specify, so extra input columns never cause name collisions.
Texts are processed without truncation. Null text is treated as empty, except in a manifest.
"""
