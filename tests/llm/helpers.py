"""Small tables for the corpus operators, all text invented for the tests."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=()):
    """A ``documents`` table of the given texts, ids from 0; ``extra`` adds columns."""
    rows = [(i, t, "en", "src0", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name in extra:
        df = df.withColumn(name, df["text"])
    return df


def saved(spark, folder, **tables):
    """Write tables as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    """All rows as tuples of ``columns``, by the first column."""
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=lambda r: r[0])
