"""Reference implementations in plain DuckDB SQL, used to independently validate query results.

Each ``<name>.sql`` is stored next to the code it validates and contains one SELECT. It reads tables as
views of the same name, and declares dependencies on other SQL files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlLibrary:
    """Registry of the SQL files in this package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file
            for directory in search_dirs
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained statement for ``name``, with all its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._text(cte_name)})"
            for cte_name in self._in_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8")

    def _in_order(self, name: str) -> list[str]:
        dependencies = [
            dep
            for line in _USES_PATTERN.findall(self._text(name))
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte_name
                        for dep in dependencies
                        for cte_name in self._in_order(dep)
                    ),
                    name,
                ]
            )
        )
