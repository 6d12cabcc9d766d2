"""Text corpus preparation for language-model training: filtering, deduplication, archiving, mixing and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, or of web
pages with ``page_id``, ``url`` and ``html``. Each operator reads only the columns it requires, so extra
columns are safe regardless of their names. ``jobs`` applies the operators to stored tables.
"""
