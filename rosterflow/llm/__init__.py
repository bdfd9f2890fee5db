"""Operators that prepare a text corpus for language-model training.

Documents are rows with at least ``doc_id`` (integer) and ``text``; any other
columns are left alone. Each module holds one operator and the job that runs
it over the tables of a folder."""
