"""Reference SQL defining each query's expected result, stored in each package's `sql` folder.

The statements run in DuckDB over the tables of a data folder, and the tests validate every query
against its statement. `{{package/name}}` inside a file includes the statement from that other file.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable

_INCLUDE = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def has_sql(package: str, name: str) -> bool:
    """Return whether `watchlake/<package>/sql/<name>.sql` exists."""
    return _file(package, name).is_file()


def load_sql(package: str, name: str) -> str:
    """Load a SQL statement and recursively expand its includes."""
    sql = _file(package, name).read_text("utf-8")
    return _INCLUDE.sub(lambda match: load_sql(*match.groups()), sql)


def _file(package: str, name: str) -> Traversable:
    return resources.files(f"watchlake.{package}").joinpath("sql", f"{name}.sql")
