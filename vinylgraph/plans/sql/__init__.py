"""Reference SQL for some jobs of ``plans.previous_files``.

Each ``NAME.sql`` states in plain SQL what the job ``NAME`` returns, over
views named after the raw tables (and, where a file says so, after other
jobs). The test suite runs them with DuckDB and compares the results with
the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

NAMES = ["read_releases_tsv", "read_tracks_tsv", "tsv_quarantine", "oldest_release_per_master"]


def reference_sql(name: str) -> str:
    """The text of ``NAME.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


# Files that read the result of another file through a view of that name.
_READS = {"oldest_release_per_master": "read_releases_tsv"}


def standalone_sql(name: str) -> str:
    """``NAME.sql`` over the raw table views only.

    A file that reads another job's view gets that job's query as a
    common table expression of the same name.
    """
    text = reference_sql(name)
    inner = _READS.get(name)
    if inner is None:
        return text
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    assert body.lstrip().startswith("WITH ")
    rest = body.lstrip()[len("WITH "):]
    return f"WITH {inner} AS (\n{reference_sql(inner)}\n),\n{rest}"
