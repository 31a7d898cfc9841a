"""Small made-up tables for the corpus operators."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

#: Rows that every operator must take: null, empty and blank texts, repeats, ties, a null source.
ODD = [(0, None, None, None, None), (1, "", "en", "a", 0), (2, " \n ", "en", "a", 3), (3, "one", "en", "b", 3), (4, "one", "en", "b", 3),
       (5, "x " * 30_000, "en", "b", 60_000), (6, "x " * 30_000, None, None, 60_000), (7, "a\tb\x0bc  d\n\n.", "fr", "a", 1)]


def docs(spark, rows=ODD):
    return spark.createDataFrame([(*r, *[None] * (5 - len(r))) for r in rows], DOCS)
