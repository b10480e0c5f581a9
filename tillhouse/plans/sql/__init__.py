"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Each file is named after a job or a shared step, and uses the jobs' default run time and limits.
A ``{{name}}`` placeholder inlines another file as a subquery. The tests compare every job's
output with its reference query.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent
_STEP_PLACEHOLDER = re.compile(r"\{\{(\w+)}}")


def render_sql(name: str, *extra_folders: Path) -> str:
    """Load ``<name>.sql`` from this package or ``extra_folders`` and expand its placeholders."""
    for folder in (SQL_FOLDER, *extra_folders):
        if (path := folder / f"{name}.sql").exists():
            template = path.read_text(encoding="utf-8")
            return _STEP_PLACEHOLDER.sub(
                lambda match: f"({render_sql(match[1], *extra_folders)})", template
            )
    raise FileNotFoundError(f"{name}.sql")
