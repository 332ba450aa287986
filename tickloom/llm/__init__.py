"""Operators that turn crawled pages and raw documents into training data for language models.

Unless documented otherwise, each operator reads the columns ``doc_id`` and ``text``, or
``page_id``, ``url`` and ``html``, and returns one row per input row, including duplicates, with its
results added as columns. Other columns pass through, result columns overwrite input columns of the
same name, and empty input produces empty output.

Nothing else in Tickloom imports this package.
"""
