"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and packing.

Every operator takes documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Rows with a null ``doc_id`` are kept and sort last. Rows with the same id but different text are distinct documents.
* Duplicate rows each produce an output row, and empty input produces empty output.
* Other columns, regardless of name, are ignored, or passed through unchanged by operators that return full rows.
"""
