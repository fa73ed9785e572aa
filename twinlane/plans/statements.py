"""Independent reference implementations of the named queries in DuckDB SQL."""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_statements() -> dict[str, str]:
    """Load the queries' ``.sql`` files, keyed by name. ``${name}`` inlines another file as a subquery."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}
