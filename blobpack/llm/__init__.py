"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents
otherwise:

- Null text is treated as an empty string, and long text is never truncated.
- Rows with a null ``doc_id`` get a result but are never compared with other documents.
- Rows with the same ``doc_id`` and ``text`` count as one document and get the same result.
- Other columns are never read. Functions that return documents pass them through regardless of
  their names; functions that return reports drop them.
- Empty input produces empty output.
"""
