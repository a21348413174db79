"""Natural product keys.

A leaf product is keyed by UPC, category and super-category; a category-level parent by category
and super-category. ``;`` inside values is not escaped: the key format is what users see.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = ";"
# Text that stands in for a missing super-category in a leaf key.
NO_SUPER_CATEGORY = "NOT APPLICABLE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def natural_key(upc: Column | str = "upc_txt", category: Column | str = "pg_categ_txt",
                super_category: Column | str = "pg_super_categ_txt") -> Column:
    """``upc;cat;super``, ``upc;cat;NOT APPLICABLE``, ``cat;super`` or ``cat``.

    NULL when the category is NULL (such rows cannot be keyed).
    """
    u, c, s = _col(upc), _col(category), _col(super_category)
    sep = F.lit(KEY_SEPARATOR)
    return (F.when(u.isNotNull() & s.isNotNull(), F.concat(u, sep, c, sep, s))
            .when(u.isNotNull(), F.concat(u, sep, c, sep, F.lit(NO_SUPER_CATEGORY)))
            .when(s.isNotNull(), F.concat(c, sep, s))
            .otherwise(c))


def parent_key(category: Column | str = "pg_categ_txt",
               super_category: Column | str = "pg_super_categ_txt") -> Column:
    """Key of a category-level parent row: ``cat;super`` or ``cat``."""
    return natural_key(F.lit(None).cast("string"), category, super_category)
