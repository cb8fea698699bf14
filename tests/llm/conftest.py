import pytest
from pyspark.sql import Row

#: Texts made up for the tests: plain, repeated, empty, missing, long and oddly spaced ones.
ODD_TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old river bank today.",
    "The quick brown fox jumps over the lazy dog near the old river bank today.",
    "", None, " \n\t ", "one", "two words", "Ünïcode ñandú ßtraße 東京 \U0001f600 text", "a" * 3000,
    "word " * 4000, "tab\tand\nnew line\r\nend",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts under unique ids, with columns that operators might use as their own names."""
    rows = [
        Row(doc_id=i, text=t, lang=None, source=None if i % 3 == 0 else f"s{i % 2}", n_chars=None, score="x", key=i, start=0, n=None)
        for i, t in enumerate(ODD_TEXTS)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, score string, key long, start int, n int")
