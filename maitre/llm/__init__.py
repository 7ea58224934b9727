"""Operators that turn a corpus of documents into training data for language models.

Every operator reads ``doc_id`` and ``text`` and ignores unused columns, regardless of their names.
The output starts with the passthrough columns listed in ``keep``; an output column replaces a
passthrough column of the same name. Empty input yields empty output, and texts are never truncated.

The rest of the library does not depend on this package.
"""
