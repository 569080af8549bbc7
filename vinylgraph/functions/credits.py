"""Credit and identity expressions for tracks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vinylgraph.functions.ids import parse_int
from vinylgraph.functions.text import normalize_text

# The only track-level extra-artist role that counts as a remix credit.
REMIX_ROLE = "Remix"


def all_credits(artist_ids: Column, remixer_ids: Column) -> Column:
    """Performing artists followed by remixers, repeats kept."""
    return F.concat(artist_ids, remixer_ids)


def credit_ids(artist_ids: Column, remixer_ids: Column) -> Column:
    """Sorted credits: order and role do not matter, multiplicity does."""
    return F.array_sort(all_credits(artist_ids, remixer_ids))


def title_key(title: Column) -> Column:
    """Normalized title used in track identity."""
    return normalize_text(title)


def track_identity(artist_ids: Column, remixer_ids: Column, title: Column) -> Column:
    """Identity of a recording: sorted credits and normalized title.

    Two tracks are the same recording when both parts are equal. The key
    itself is compared, never a hash of it.
    """
    return F.struct(
        credit_ids(artist_ids, remixer_ids).alias("credit_ids"),
        title_key(title).alias("title_key"),
    )


def remixer_credits(extra_artists: Column) -> Column:
    """Ids of extra artists whose role is exactly 'Remix', in order.

    'remix', 'Remix ' and 'Remix, Producer' do not count. ``extra_artists``
    is an array of structs with string fields ``id`` and ``role``; credits
    without a valid id are left out.
    """
    kept = F.filter(F.coalesce(extra_artists, F.array()), lambda a: a["role"] == F.lit(REMIX_ROLE))
    return F.filter(F.transform(kept, lambda a: parse_int(a["id"])), lambda i: i.isNotNull())


def inherit_release_artists(own_ids: Column, release_ids: Column) -> Column:
    """A track without artists of its own takes the release's; never both."""
    return F.when(F.size(own_ids) > 0, own_ids).otherwise(release_ids)
