"""Reference SQL for the jobs with a fixed result, as DuckDB-dialect text.

Each ``<name>.sql`` beside the job modules states, independently of the
Spark code, what one job returns over the warehouse tables (views named as
the tables).  A file may embed another job's SQL as ``{other_name}``; the
loader expands it as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def reference_sql(name: str, package: str = "ledgerline.plans") -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")

    def expand(match: re.Match) -> str:
        return "(\n" + reference_sql(match.group(1), package) + "\n)"

    return _PLACEHOLDER.sub(expand, text)


def has_reference_sql(name: str, package: str = "ledgerline.plans") -> bool:
    return resources.files(package).joinpath(f"{name}.sql").is_file()
