"""DuckDB SQL that states what some jobs return, written the direct way
(plain windows over whole users, no blocks or grids), so that tests can
compare each job with an independent formulation over the same tables."""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every ``<job>.sql`` in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
