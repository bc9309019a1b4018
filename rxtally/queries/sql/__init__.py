"""Plain DuckDB statements of what the named queries return. The tests compare the two.

Each ``<query>.sql`` selects from the warehouse tables, and from the relations in ``shared``.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable


def load_raw_statements() -> dict[str, str]:
    """The statement of each query that has one, by query name, as it stands in its file."""
    return _read_sql_files(resources.files(__name__))


def build_statements() -> dict[str, str]:
    """The same, made self-contained."""
    return {
        name: prepend_shared_ctes(select)
        for name, select in load_raw_statements().items()
    }


def prepend_shared_ctes(select: str) -> str:
    """Put the definitions of the shared relations that a statement uses in front of it."""
    shared = _read_sql_files(resources.files(__name__) / "shared")
    definitions = ",\n".join(
        f"{name} AS (\n{shared[name]})" for name in _needed(select, shared)
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{select})" if definitions else select


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _needed(select: str, shared: dict[str, str]) -> list[str]:
    """The shared relations that a statement mentions, each after those that it builds on."""
    mentioned = [word for word in re.findall(r"\w+", select) if word in shared]
    return list(
        dict.fromkeys(
            name
            for word in mentioned
            for name in [*_needed(shared[word], shared), word]
        )
    )
