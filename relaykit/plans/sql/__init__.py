"""DuckDB SQL stating the result of some jobs over the same logs (registered as
views under their names).  Used as independent checks of the Spark jobs."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
