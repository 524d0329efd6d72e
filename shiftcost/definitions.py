"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package keeps its definitions in a ``sql`` folder. They specify a query's expected output and
are written for clarity rather than scale; the tests compare the Spark jobs against them.
``${name}`` expands to the definition of that name, as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


class _SubqueryResolver(dict):
    def __missing__(self, name: str) -> str:
        return f"(\n{load_sql_definition(name)}\n)"


def has_sql_definition(name: str) -> bool:
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Load a definition and expand it into one self-contained statement over the input tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    return Template(sql).substitute(_SubqueryResolver()).strip()
