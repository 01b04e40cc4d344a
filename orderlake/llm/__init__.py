"""Operators that prepare text, pages and embeddings as training data for language models.

All operators follow the same conventions:

* Each input row is treated as a distinct record, even if its id is null or duplicated. When
  selecting by smallest id, nulls sort last and ties are broken by a content hash.
* Null text is treated as an empty string. Empty input gives an empty result with the usual schema.
* Unless documented otherwise, an operator returns its input rows with new columns added. An input
  column with the same name as an added column is overwritten; all others pass through unchanged.
* Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
