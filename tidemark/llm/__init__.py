"""Operators that turn web pages and documents into training data for language models.

Documents have the columns ``doc_id`` (an integer) and ``text``; pages have ``page_id``, ``url`` and ``html``.
Additional columns may have any name and never affect the results.
"""
