"""Reference SQL that defines the expected result of each query.

Each package stores these statements in a `sql` directory next to its code, in files named after the
queries. They run on DuckDB against views named after the raw tables and are not optimized for
scale. The tests validate the Spark plans against them.
"""

from importlib.resources import files


def with_clean_table_ctes(query: str) -> str:
    """Prefix a query with the shared CTEs that define the clean tables."""
    cte_file = files("patentloom.model") / "sql" / "clean_tables.sql"
    return f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def statement(package: str, name: str) -> str:
    """Load a package's `<name>.sql` and prepend the clean table CTEs so that it is ready to run."""
    return with_clean_table_ctes(
        (files(package) / "sql" / f"{name}.sql").read_text("utf-8")
    )


def list_statements(package: str) -> list[str]:
    """Return the sorted names of a package's SQL statements."""
    return sorted(
        entry.name.removesuffix(".sql") for entry in (files(package) / "sql").iterdir()
    )
