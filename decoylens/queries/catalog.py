"""Look up queries by name and load their reference SQL."""

from collections.abc import Callable
from importlib.resources import files
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from decoylens.queries import (
    behaviour,
    credentials,
    exploration,
    ingestion,
    learning,
    live,
    origins,
    publishing,
    relations,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    ingestion,
    exploration,
    publishing,
    origins,
    traffic,
    credentials,
    behaviour,
    relations,
    learning,
    live,
)

_SQL_DIR = files(__package__) / "sql"

# Views shared by the SQL statements. Each view must be listed after its dependencies.
_SHARED_VIEWS = (
    "parsed_lines",
    "raw_events",
    "archived_lines",
    "dated_events",
    "login_events",
    "command_events",
    "ip_counts",
    "ipv4_hosts",
    "last_lookups",
    "last_answers",
    "placed_ips",
    "range_matches",
    "rule_matches",
    "episode_hours",
    "named_servers",
    "guesses",
    "whole_chains",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module``, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_public_functions(topic).items()
    }


def load_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL, or ``None`` if the query has no unique correct result.

    The statements are written for simplicity rather than scale, so they serve as an independent
    check. They expect each input table to be registered as a view of the same name.
    """
    sql_file = _SQL_DIR / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    main_sql = f"SELECT * FROM (\n{sql_file.read_text('utf-8')})"
    ctes: list[str] = []
    for name in reversed(_SHARED_VIEWS):
        if any(name in sql for sql in (main_sql, *ctes)):
            definition = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
            ctes.insert(0, f"{name} AS (\n{definition})")
    return "WITH " + ",\n".join(ctes) + f"\n{main_sql}" if ctes else main_sql
