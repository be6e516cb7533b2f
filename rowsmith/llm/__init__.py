"""Operators for preparing language-model training text: filtering,
de-duplication, decontamination, tokenization and storage of documents.

Each module holds one operator with a general interface (any table with an id
and a text column) and the query that applies it to the ``documents`` table.

Conventions shared by all operators:

* A null text counts as empty, unless the operator says otherwise.
* Results have their own columns and are keyed by the document id; other
  columns of the input are never read, so no name can clash.
* Operators that compare documents (exact and near-duplicates, repeated strings
  and lines) take rows that repeat another row's id and text for one document.
  All others treat every row as a document.
"""
