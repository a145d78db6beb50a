"""Operators that turn a text corpus into training data for language models.

Input documents need ``doc_id`` and ``text`` columns. Nothing else in the library imports this
package, and it is the only one that depends on tokenizers, sentencepiece, xxhash and zstandard.
"""
