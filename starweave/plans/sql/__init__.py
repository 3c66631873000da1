"""DuckDB SQL stating what some jobs return, over the extract tables registered
as views under their names.  Each file is named for the job it describes; tests
compare the job's rows with the SQL's."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file beside this module."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
