"""Operators that turn raw documents into training data for a language model.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow the same conventions:

- Null text is treated as an empty string. Texts are always processed in full.
- Other columns pass through unchanged, unless overwritten by an output column with the same name.
- Every input row gets a result, including duplicate rows, and empty input produces empty output.
- When documents are compared, ``doc_id`` is the key: rows with the same id are treated as one document
  and get the same result. Rows with a null id are excluded from comparison and kept.

``kinfold.llm.reports`` applies each operator to a directory of tables.
"""
