"""Reference implementations of the queries in DuckDB SQL, over views of the input tables."""

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return self-contained SQL statements, keyed by query name."""
    shared_ctes = _read("shared")
    return {
        name: _prepend_shared_ctes(sql, shared_ctes) for name, sql in _read(".").items()
    }


def _read(directory: str) -> dict[str, str]:
    entries = sorted(
        (files(__name__) / directory).iterdir(), key=lambda entry: entry.name
    )
    return {
        e.name.removesuffix(".sql"): e.read_text()
        for e in entries
        if e.name.endswith(".sql")
    }


def _prepend_shared_ctes(sql: str, shared_ctes: dict[str, str]) -> str:
    """Prepend the shared CTEs that ``sql`` references, in dependency order."""
    used_ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
            if name in shared_ctes and name not in used_ctes:
                collect_dependencies(shared_ctes[name])
                used_ctes[name] = f"{name} AS (\n{shared_ctes[name]})"

    collect_dependencies(sql)
    return (
        f"WITH {', '.join(used_ctes.values())}\nSELECT * FROM (\n{sql})"
        if used_ctes
        else sql
    )
