"""DuckDB SQL equivalents of the jobs, used to document their results and verify them in tests."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_equivalent_sql(job: Callable) -> str | None:
    """Load ``sql/<job name>.sql`` from the job's directory, or return None if the job has no SQL equivalent.

    Each ``${name}`` placeholder is expanded recursively with the contents of ``<name>.sql``.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _read_sql_with_includes(path) if path.exists() else None


def _read_sql_with_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _read_sql_with_includes(
            next(_PLANS_DIR.rglob(f"{match[1]}.sql"))
        ),
        path.read_text("utf-8"),
    )
