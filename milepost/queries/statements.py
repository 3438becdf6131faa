"""Reference SQL implementations (DuckDB dialect) used to validate query results.

Each file in ``sql/`` contains one SELECT and is named after its result. It can read the input tables, or
reference another file's result by using that file's name as a table name.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*folders: Path) -> dict[str, str]:
    """Load SQL files as standalone statements keyed by file stem, with their dependencies included as CTEs."""
    sql_by_name = {
        path.stem: path.read_text("utf-8").strip()
        for folder in folders
        for path in folder.glob("*.sql")
    }

    def resolve_cte_order(name: str) -> list[str]:
        dependencies = dict.fromkeys(
            table
            for table in _TABLE_REFERENCE_PATTERN.findall(sql_by_name[name])
            if table in sql_by_name
        )
        return list(
            dict.fromkeys(
                [
                    *(
                        cte
                        for table in dependencies
                        for cte in resolve_cte_order(table)
                    ),
                    name,
                ]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]}\n)"
            for cte in resolve_cte_order(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
