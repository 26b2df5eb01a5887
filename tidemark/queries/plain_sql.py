"""Reference implementations of the queries in plain DuckDB SQL, used to verify results in tests.

Each file in ``sql/`` defines the relation of the same name, using brute force where possible. A
header line such as ``-- uses: stage_events, stage_areas`` declares the files it depends on.
``$name`` expands to another relation's full statement, so it can be evaluated over redefined inputs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class SqlRelations:
    """Registry of the SQL relations defined in ``sql/`` and any extra directories."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).with_name("sql"), *extra_folders)
        self._texts = {
            file.stem: file.read_text().strip()
            for folder in folders
            for file in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained statement that selects the relation, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{relation} AS (\n{self._texts[relation]}\n)"
            for relation in self._in_order(name)
        )
        expanded_ctes = re.sub(
            r"\$([a-z_]+)", lambda match: f"({self.statement(match[1])})", ctes
        )
        return f"WITH {expanded_ctes}\nSELECT * FROM {name}"

    def _in_order(self, name: str) -> list[str]:
        header = self._texts[name].partition("\n")[0]
        dependencies = (
            header.removeprefix(_USES_DIRECTIVE).split(",")
            if header.startswith(_USES_DIRECTIVE)
            else []
        )
        return list(
            dict.fromkeys(
                [
                    *(
                        relation
                        for dep in dependencies
                        for relation in self._in_order(dep.strip())
                    ),
                    name,
                ]
            )
        )
