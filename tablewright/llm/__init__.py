"""Operators that turn raw pages, messages and documents into training data for language models.

All operators follow these conventions and document any additional ones:

* Null text is treated as empty, and empty input produces empty output. Texts are processed in full.
* Other columns pass through unchanged, including nulls. An output column replaces an input column of the same name.
* Documents are compared in ascending ``doc_id`` order, nulls last. Rows with the same id and text count as one
  document, and each row receives that document's result. Rows with the same id but different text are distinct
  documents, with ties broken by a hash of the text.
"""
