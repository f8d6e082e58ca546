"""Corpus preparation for language model training: scoring, filtering, deduplication, mixing and packing.

The operators take DataFrames and read only their documented columns, so any other columns can have arbitrary names.
``queries`` runs each operator on a directory of tables. Nothing else in the library depends on this package.
"""

from tarnhouse.session import register_modules_by_value

register_modules_by_value(__name__)
