"""Discover the built-in queries and load their equivalent SQL."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module_info.ispkg
    ]
    modules = [
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_equivalent_sql(query: Query) -> str | None:
    """Load a query's SQL from its package, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    ctes: dict[str, str] = {}
    body = _read_sql(path, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _read_sql(path: Path, ctes: dict[str, str]) -> str:
    """Read a SQL file, adding the shared CTEs it references to `ctes` in dependency order."""
    sql = path.read_text(encoding="utf-8")
    for names in _USES_PATTERN.findall(sql):
        for name in names.split(", "):
            if name not in ctes:
                ctes[name] = _read_sql(_PLANS_DIR / "shared_sql" / f"{name}.sql", ctes)
    return _USES_PATTERN.sub("", sql)
