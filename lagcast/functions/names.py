"""Column expressions for matching merchant names and building composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagcast.config import WatchlistEntry


def matches_watchlist_entry(name: Column, entry: WatchlistEntry) -> Column:
    """Check whether a merchant name matches a watchlist entry. Matching is literal and accent-sensitive."""
    return (
        name == entry.pattern
        if entry.exact
        else F.lower(name).contains(entry.pattern.lower())
    )


def pair_key(*parts: Column | str, separator: str = "_") -> Column:
    """Concatenate the non-null parts into a composite key. Returns an empty string if all parts are null."""
    return F.concat_ws(separator, *parts)


def split_key(key: Column, separator: str = "_") -> tuple[Column, Column]:
    """Split a key into a prefix and a suffix that starts with the last separator, or is empty if there is none.

    The split uses byte offsets, so the two parts concatenate to the original key even if it is not valid UTF-8.
    """
    key_bytes = key.cast("binary")
    suffix_len = F.octet_length(F.substring_index(key, separator, -1)) + len(
        separator.encode()
    )
    prefix_len = F.octet_length(key) - F.when(
        key.contains(separator), suffix_len
    ).otherwise(0)
    return F.substr(key_bytes, F.lit(1), prefix_len).cast("string"), F.substr(
        key_bytes, prefix_len + 1
    ).cast("string")
