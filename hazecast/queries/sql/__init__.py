"""DuckDB SQL reference implementations of the queries, written for clarity rather than scale.

The tests compare each query against the SQL file of the same name. Files can include each other: `{name}` expands to
`name.sql` as a subquery, and `{name of rows}` also substitutes `rows` for that file's `$input`.

NaN is detected by string comparison. Parquet statistics exclude NaN, so DuckDB would otherwise assume no value is NaN.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)(?: of (\w+))?\}")


def render_statement(name: str) -> str:
    """Return the SQL with all includes expanded. It expects each input table as a view of the same name."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1]).replace('$input', match[2] or '')})",
        template,
    )
