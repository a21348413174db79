"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from feedmart.functions.dates import date_class, normalize_date
from feedmart.functions.keys import natural_key, parent_key
from feedmart.functions.kinds import KIND_ALIASES, KINDS, kinds_of, with_kind
from feedmart.functions.text import split_fields, strip_space

__all__ = ["date_class", "normalize_date", "natural_key", "parent_key", "KIND_ALIASES", "KINDS",
           "kinds_of", "with_kind", "split_fields", "strip_space"]
