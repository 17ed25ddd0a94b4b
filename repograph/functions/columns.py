"""Reusable column expressions.

They stay plain Catalyst expressions, so every operator that uses them keeps
its filters inside whole-stage code generation and lets the optimizer push
them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PUSH_EVENT = "PushEvent"
"""The event type that records pushes; compared exactly, case-sensitive."""

RANK_DECIMALS = 9
"""Ranks are compared after rounding to this many decimals, so that ties in
floating-point sums do not depend on summation order."""


def non_empty(c: Column) -> Column:
    """True when a string column is neither null nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def valid_push(
    type_col: Column,
    user_id: Column,
    login: Column,
    repo_id: Column,
    repo_name: Column,
) -> Column:
    """A push usable for the collaboration graph.

    The type is exactly ``PushEvent`` (null types drop out), both ids are
    present and the login and repository name are present and non-empty.
    Nothing is trimmed or case-folded.
    """
    return (
        (type_col == F.lit(PUSH_EVENT))
        & user_id.isNotNull()
        & repo_id.isNotNull()
        & non_empty(login)
        & non_empty(repo_name)
    )


def latest_login_key(created_at: Column, login: Column) -> Column:
    """Ordering key whose maximum picks the latest login of an account.

    Rows without a time count as earliest; among rows with equal times the
    greatest login in binary order wins.  ``max`` over this struct is an
    ordinary partial aggregate, so no group is ever sorted as a whole.
    """
    return F.struct(
        created_at.isNotNull().alias("timed"),
        created_at.alias("at"),
        login.alias("login"),
    )


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    days = F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def rank_key(rank: Column) -> Column:
    """Rank rounded for leaderboard ordering (descending rank, then id)."""
    return F.round(rank, RANK_DECIMALS)
