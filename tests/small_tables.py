"""Small feeds and comparable rows for tests."""

import datetime as dt

from courtline.schemas import FEED_SCHEMAS

FETCHED = dt.datetime(2024, 1, 1, 12, 0, 0)


def feed(spark, kind, rows):
    """A feed DataFrame from dicts; missing columns are NULL, feed_seq numbers rows if absent."""
    schema = FEED_SCHEMAS[kind]
    out = []
    for i, r in enumerate(rows, start=1):
        r = dict(r)
        if "feed_seq" in schema.names:
            r.setdefault("feed_seq", i)
        if "fetched_at" in schema.names:
            r.setdefault("fetched_at", FETCHED)
        out.append(tuple(r.get(name) for name in schema.names))
    return spark.createDataFrame(out, schema)


def rows_of(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
