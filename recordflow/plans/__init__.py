"""Multi-step plans: match stages, stored match requests, appended keyed tables and exports."""

from recordflow.plans.appended import append_rows, read_current
from recordflow.plans.match import match_condition, match_pipeline, parse_match_requests, run_match_requests

__all__ = [
    "append_rows",
    "match_condition",
    "match_pipeline",
    "parse_match_requests",
    "read_current",
    "run_match_requests",
]
