"""DataFrame operators: each takes a DataFrame and returns a new one."""
from recordflow.operators.grouping import count_rows, group_by_key, reduce_sum
from recordflow.operators.records import first_row, key_by, map_values
from recordflow.operators.udfs import udf_filter, udf_map, udf_reduce
from recordflow.operators.versions import latest_versions, name_changes, stale_rows, version_history, with_neighbours

__all__ = [
    "count_rows",
    "first_row",
    "group_by_key",
    "key_by",
    "latest_versions",
    "map_values",
    "name_changes",
    "reduce_sum",
    "stale_rows",
    "udf_filter",
    "udf_map",
    "udf_reduce",
    "version_history",
    "with_neighbours",
]
