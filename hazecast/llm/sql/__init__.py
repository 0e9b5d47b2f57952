"""DuckDB reference implementations of the corpus queries expressible in SQL, used by tests to verify results."""

from importlib.resources import files

URL_VERDICTS_SQL = (
    files(__name__).joinpath("url_verdicts.sql").read_text(encoding="utf-8")
)
