"""Reference statements of job results in DuckDB SQL.

Each ``<job>.sql`` file beside the jobs states, over the same tables
registered as views under their own names, what the job returns.  They are
independent specifications used to test the Spark jobs; nothing in the
library executes them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
