"""Reference SQL (DuckDB dialect) stating what each main-feed query returns.

Every file continues the common table expressions of ``staged_main_feed.sql``,
which stage ``txn_rows`` and ``roster_rows`` and build the shared lookups. The
test suite runs them over the same tables to cross-check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "staged_main_feed"


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = resources.files(__package__).iterdir()
    return sorted(
        f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] != PRELUDE
    )


def reference_sql(name: str) -> str:
    """The complete statement for ``name``: the shared WITH list plus its body."""
    pkg = resources.files(__package__)
    prelude = (pkg / f"{PRELUDE}.sql").read_text(encoding="utf-8")
    body = (pkg / f"{name}.sql").read_text(encoding="utf-8").strip()
    prelude_lines = [ln for ln in prelude.splitlines() if not ln.startswith("--")]
    return "WITH " + "\n".join(prelude_lines).strip() + "\n" + body
