"""Row-level derived columns; every other column passes through unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrail.functions.identifiers import all_equal_flag, key_part
from snaptrail.functions.timeparts import season_label


def fill_from(df: DataFrame, chains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add each named column as the first non-NULL of its list of columns."""
    return df.withColumns({name: F.coalesce(*[F.col(c) for c in chain]) for name, chain in chains.items()})


def with_season(df: DataFrame, time: Column | str, name: str = "season_year") -> DataFrame:
    """Add the season label of ``time``'s month; NULL for a NULL time."""
    return df.withColumn(name, season_label(time))


def split_key(df: DataFrame, key: str, names: Sequence[str], sep: str = "-") -> DataFrame:
    """Add the 1st, 2nd, ... parts of a separated key; a missing part is ``''``, NULL for a NULL key."""
    return df.withColumns({name: key_part(key, i + 1, sep) for i, name in enumerate(names)})


def flag_consistency(df: DataFrame, pairs: Sequence[tuple[Column | str, Column | str]], name: str) -> DataFrame:
    """Add a 0/1 flag: 1 when every pair is equal; a NULL on either side gives 0."""
    cols = [(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b) for a, b in pairs]
    return df.withColumn(name, all_equal_flag(cols))
