"""DuckDB statements of what the queries return, used as independent checks.

Each ``sql/<query>.sql`` file is a self-contained DuckDB query over the
archive tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map query name to its DuckDB SQL text."""
    folder = resources.files("repograph.plans") / "sql"
    return {
        item.name[: -len(".sql")]: item.read_text()
        for item in sorted(folder.iterdir(), key=lambda p: p.name)
        if item.name.endswith(".sql")
    }
