import math
import os
import sys
from decimal import Decimal

import pandas as pd
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from relaykit.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="relaykit-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return pd.Timestamp(v.isoformat()).value // 1000
    if hasattr(v, "year") and hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.asDict().items()))
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def rows_of(df, columns=None):
    """Normalized multiset of rows of a Spark DataFrame, a pandas DataFrame or a list of tuples."""
    if isinstance(df, list):
        raw = df
    elif hasattr(df, "toPandas") or hasattr(df, "collect") and not isinstance(df, pd.DataFrame):
        columns = columns or df.columns
        raw = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    else:
        columns = columns or list(df.columns)
        raw = [tuple(x for x in r) for r in df[columns].itertuples(index=False, name=None)]
    out = [tuple(_norm_value(x) for x in r) for r in raw]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual, expected, columns=None):
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    diff = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
