"""DataFrame transforms: unnest and flatten, rollups, merges and reviews."""

from rollkeep.operators.merge import merge_accumulate, merge_replace, reconcile
from rollkeep.operators.nested import (
    LINE_COLUMNS,
    explode_items,
    explode_with_fields,
    flatten_items,
    itemless_orders,
    lateral_view_items,
    preview,
    project_orders,
)
from rollkeep.operators.rollups import customer_rollup, estimate_check, rollup, single_measure

__all__ = [
    "LINE_COLUMNS",
    "customer_rollup",
    "estimate_check",
    "explode_items",
    "explode_with_fields",
    "flatten_items",
    "itemless_orders",
    "lateral_view_items",
    "merge_accumulate",
    "merge_replace",
    "preview",
    "project_orders",
    "reconcile",
    "rollup",
    "single_measure",
]
