"""DuckDB equivalents of every query expressible in SQL, used to verify results independently.

Each statement is named after its query and stored in the ``sql`` folder next to the query's code. The
statements expect the raw tables as views and share the common table expressions in ``cleaned_tables.sql``.
"""

from importlib.resources import files

_PACKAGES = ("plans", "quality", "analysis", "streaming")


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement to make it self-contained."""
    shared_ctes = (
        files("itinera").joinpath("cleaned_tables.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"


def load_statements() -> dict[str, str]:
    """Return the self-contained SQL statements, keyed by query name."""
    return {
        script.name.removesuffix(".sql"): with_shared_ctes(
            script.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for script in sorted(
            files("itinera").joinpath(package, "sql").iterdir(), key=str
        )
    }
