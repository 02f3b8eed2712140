"""Club-name rules."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Long club names and the short form every job uses; whole-value, case-sensitive.
TEAM_ALIASES = {
    "Manchester United": "Man United",
    "Manchester City": "Man City",
    "Tottenham": "Tottenham Hotspur",
    "Newcastle": "Newcastle United",
}


def standardize_team(c: Column | str) -> Column:
    """Map the known long names to their short forms; every other value, null
    included, is unchanged. Applied once, so it is idempotent."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for long_name, short_name in TEAM_ALIASES.items():
        expr = (F.when(col == long_name, F.lit(short_name)) if expr is None
                else expr.when(col == long_name, F.lit(short_name)))
    return expr.otherwise(col)


def name_group_key(c: Column | str) -> Column:
    """Unicode NFC form, blanks trimmed at both ends, lower case.

    Spark SQL has no Unicode normaliser, so this runs as an Arrow-batched
    pandas UDF; callers apply it to distinct spellings only, never to every line.
    """
    def group_keys(names: pd.Series) -> pd.Series:
        import unicodedata as ud
        return names.map(lambda s: None if s is None else ud.normalize("NFC", s).strip(" ").lower())

    return F.pandas_udf(group_keys, StringType())(c)
