"""Prepare a text corpus for language model training: filter, deduplicate, mix sources and write token files.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text``, and ignore other columns unless stated
otherwise. ``jobs`` applies each operator to the tables in a folder. Nothing else in the library depends on this
package.
"""
