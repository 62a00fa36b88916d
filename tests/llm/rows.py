"""Small document tables that the corpus tests build."""

ODD = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept STRING, score STRING, band STRING"


def documents(spark, texts, first=0):
    """Rows with clashing extra columns, some of them null."""
    rows = [(first + i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s/{i % 2}", None, "x", None, "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ODD)
