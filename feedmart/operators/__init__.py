"""Reusable DataFrame -> DataFrame operators."""

from feedmart.operators.selection import asc, desc, first_per_group, last_per_group
from feedmart.operators.rollup import unanimous_rollup
from feedmart.operators.schema import conform_schema
from feedmart.operators.members import new_members
from feedmart.operators.numbering import number_rows, number_within_groups
from feedmart.operators.changes import append_once, delete_where, merge_upsert, update_where

__all__ = ["asc", "desc", "first_per_group", "last_per_group", "unanimous_rollup",
           "conform_schema", "new_members", "number_rows", "number_within_groups", "append_once",
           "delete_where", "merge_upsert", "update_where"]
