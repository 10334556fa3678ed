"""Predefined queries over a data directory.

Each takes ``(spark, data_dir)``, reads ``<table>.parquet`` tables from that directory and returns a DataFrame.
Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. The files in
``sql/`` are single-node reference SQL implementations, which the tests compare with the Spark results.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def sql_names() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in (files(__name__) / "sql").iterdir()
        if entry.is_file()
    )


def sql_for(name: str) -> str:
    """Return a query's DuckDB SQL, inlining the dependencies in its leading ``-- uses:`` line as CTEs."""
    sql_path = files(__name__) / "sql" / f"{name}.sql"
    sql = (
        sql_path
        if sql_path.is_file()
        else files(__name__) / "sql" / "steps" / f"{name}.sql"
    ).read_text("utf-8")
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_PREFIX):
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{sql_for(dependency)})"
        for dependency in first_line.removeprefix(_USES_PREFIX).split()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
