"""Prepare a text corpus for training language models: clean, deduplicate, scan and tokenize it.

Nothing else in traitlens depends on this package. Its operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* IDs may be null or duplicated. Each input row is treated as a separate document.
* Empty input produces an empty result with the usual schema.
* Extra input columns do not affect an operator. When they are passed through, an output column
  overwrites any input column with the same name.
"""
