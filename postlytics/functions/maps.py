"""Folding ranked rows into a map, as the leaderboard stores them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ranked_map(entries: Column) -> Column:
    """Map from an array of ``struct(rank, key, value)``.

    Entries are applied in rank order, so when two entries share a key the
    later-ranked one wins, like successive puts into a map. An empty array
    gives an empty map. ``map_from_entries`` rejects duplicate keys, so the
    earlier duplicates are removed first.
    """
    ordered = F.array_sort(entries)
    last_per_key = F.filter(
        ordered,
        lambda e, i: ~F.exists(
            F.slice(ordered, i + 2, F.greatest(F.size(ordered), F.lit(1))),
            lambda later: later["key"] == e["key"],
        ),
    )
    return F.map_from_entries(
        F.transform(last_per_key, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    )
