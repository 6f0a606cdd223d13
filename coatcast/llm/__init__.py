"""Operators that prepare text corpora for language models. The rest of the library does not use them.

A *document* is a row with an integer ``doc_id`` and a ``text``. A *word* is a run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
