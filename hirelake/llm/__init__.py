"""Training corpus preparation: filtering, deduplication, scoring, tokenisation and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Reporting operators read only their
documented columns, and filters return the input columns unchanged, so extra columns may have any name.
Texts are never truncated, and empty input produces an empty result with the usual schema.
Nothing else in the library depends on this package.
"""
