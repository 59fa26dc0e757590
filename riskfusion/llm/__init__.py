"""Corpus preparation for language model training: filtering, deduplication, scanning and mixing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and texts are never truncated;
- rows with the same id and text produce identical results, and null ids sort last;
- empty input produces an empty result with the usual schema;
- extra columns may have any name, but are overwritten if they collide with an output column.
"""
