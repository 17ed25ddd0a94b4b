"""Column expressions shared by the operators."""

from repograph.functions.columns import (
    PUSH_EVENT,
    latest_login_key,
    non_empty,
    rank_key,
    utc_date,
    valid_push,
)

__all__ = ["PUSH_EVENT", "latest_login_key", "non_empty", "rank_key", "utc_date", "valid_push"]
