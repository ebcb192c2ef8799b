"""Small document tables that the tests build."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=False):
    """Documents from texts, or from (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, None, "src0", len(t or "")) for i, t in rows], SCHEMA)
    if extra:  # columns whose names an operator may use itself
        for name in ("start", "digit", "fingerprint", "count", "score", "_id"):
            df = df.selectExpr("*", f"'x' as {name}")
    return df
