"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with ``doc_id bigint`` and ``text string``; any other columns are left unchanged. See the
README for the list of operators. Nothing else in Brookmill depends on this package.
"""

from brookmill.session import register_pickle_by_value

register_pickle_by_value(__name__)
