"""Reference SQL queries (DuckDB dialect) used to cross-check job output.

Each ``.sql`` file sits next to the job it describes and favours clear correctness over
performance. A ``${name}`` placeholder expands to ``name.sql`` as a subquery.
"""

from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def spec_names() -> set[str]:
    return set(_FILES)


def spec_sql(name: str) -> str:
    """Return the query ``name`` over a dataset's tables, with its dependencies inlined."""
    template = Template(_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dep: f"({spec_sql(dep)})" for dep in template.get_identifiers()}
    )
