import os

import pytest
from pyspark.sql import functions as F

#: Made-up rows: nulls, blanks, ties, repeated rows, odd characters and a long text.
ODD_ROWS = [
    (None, None, None), (None, "no id here but some words", "a"), (1, None, "a"), (2, "", "a"), (2, "", "a"),
    (3, "Same Text", "a"), (4, "same text", None), (5, "SAME TEXT", "b"), (5, "SAME TEXT", "b"),
    (6, "É one\tline \x0b\n\n\n", "b"), (7, "é one\tline \x0b\n\n\n", "b"), (8, "   \n\t ", "c"),
    (9, "word " * 60_000, "c"), (10, "\U0001f600   x y", "\U0001f600"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents with extra columns whose names clash with the operators' own."""
    rows = spark.createDataFrame(ODD_ROWS, "doc_id long, text string, source string")
    extra = {c: F.lit("clash") for c in ("id", "row", "block", "sha", "pos", "size", "label", "lang")}
    return rows.withColumns(extra)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture
def documents(spark, tables):
    return spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()
