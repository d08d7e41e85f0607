"""Look-up keys for place names.

Unicode NFKC normalisation has no built-in Spark function, so the key is
computed by a vectorised pandas UDF (Arrow batches, one call per batch);
it is a short per-value helper and all grouping stays in Spark. The UDF is
built by a factory so it carries its own code to the Python workers and
needs no installed copy of this package there.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name):
    """NFKC, case-folded, outer white space trimmed, inner runs collapsed to one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


def _make_udf():
    import pandas as pd

    def key(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: None if s is None else " ".join(ud.normalize("NFKC", s).casefold().split()))

    return F.pandas_udf(key, "string")


def name_key(c: Column) -> Column:
    """Column of :func:`normalise_name` keys."""
    return _make_udf()(c)
