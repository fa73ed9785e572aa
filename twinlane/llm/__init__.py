"""Corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package. Its operators share these conventions:

* They take a DataFrame and, unless documented otherwise, return every input row with result columns added.
  Duplicate rows are preserved, and empty input produces empty output.
* A result column overwrites an input column of the same name. All other columns pass through unchanged.
* Texts are never truncated, regardless of length.
"""
