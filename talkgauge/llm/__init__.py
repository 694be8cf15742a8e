"""Corpus preparation for language-model training: filtering, deduplication, scanning, mixing, packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns, both of which may contain nulls and
duplicates. Extra columns are safe under any name: when an operator passes the input columns through,
an output column overwrites an input column of the same name. Empty input produces empty output.

Nothing else in the library imports this package.
"""

from talkgauge.workers import register_modules_by_value

register_modules_by_value(__name__)
