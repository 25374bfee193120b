"""Small document tables, made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: NULL, empty, blank, letterless, repeated and very long texts; a NULL id, language and source.
ODD_DOCS = [
    (1, None, "en", "a", None),
    (2, "", "en", "a", 0),
    (3, " \t\n", None, None, 3),
    (4, "123 456 --", "en", "b", 10),
    (5, "one two three four five six", "en", "b", 27),
    (5, "one two three four five six", "en", "b", 27),
    (None, "one two three four five six", None, None, 27),
    (6, "word " * 60_000, "en", "a", 300_000),
    (7, "x" * 200_000, None, "c", 200_000),
]


def odd_docs(spark):
    return spark.createDataFrame(ODD_DOCS, DOCS)


def no_docs(spark):
    return spark.createDataFrame([], DOCS)
