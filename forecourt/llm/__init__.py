"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. Nothing else in the library
depends on this package.
"""

import sys

from forecourt.runtime import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
