"""Operators that turn a raw text corpus into training data for language models.

They take a table of documents with an integer ``doc_id`` and a ``text`` column, and follow two conventions:

* Row-level operators (language, fluency, quality, pieces) return every input row, including those with null or
  duplicate ids, and append their output columns. An input column of the same name is replaced.
* Operators that relate documents to each other or to files need a unique key. They drop rows with a null id
  and deduplicate by id, keeping the lexicographically greatest text.
"""
