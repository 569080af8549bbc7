"""Column expressions: text normalization, id parsing and track identity."""

from vinylgraph.functions.credits import (
    all_credits,
    credit_ids,
    inherit_release_artists,
    remixer_credits,
    title_key,
    track_identity,
)
from vinylgraph.functions.ids import is_int, join_ids, parse_id_list, parse_int, split_fields, split_list
from vinylgraph.functions.text import (
    display_name,
    flatten_line_breaks,
    lookup_key,
    normalize_text,
    split_disambiguator,
)

__all__ = [
    "all_credits",
    "credit_ids",
    "display_name",
    "flatten_line_breaks",
    "inherit_release_artists",
    "is_int",
    "join_ids",
    "lookup_key",
    "normalize_text",
    "parse_id_list",
    "parse_int",
    "remixer_credits",
    "split_disambiguator",
    "split_fields",
    "split_list",
    "title_key",
    "track_identity",
]
