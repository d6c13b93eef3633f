"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have a ``page_id``, a ``url``
and ``html``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, even if IDs are duplicated or null;
- empty input produces an empty result with the usual schema;
- extra input columns are allowed. When input columns are passed through, an output column
  overwrites any input column of the same name.

Nothing else in the library imports this package.
"""
