"""Compare tables by their sorted rows."""

from __future__ import annotations


def rows(df, *cols):
    """Rows of ``df`` as a sorted list of tuples (lists made hashable)."""
    def norm(v):
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v

    picked = df.select(*cols) if cols else df
    return sorted((tuple(norm(v) for v in r) for r in picked.collect()), key=sort_key)


def sort_key(row):
    """Order rows with NULLs last in each position."""
    return tuple((v is None, 0 if v is None else v) for v in row)
