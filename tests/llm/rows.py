"""Small documents for the tests: null, empty, long and repeated texts, and
extra columns whose names the operators use themselves.  All made up."""

ODD_TEXTS = [None, "", " ", "\n \t", "one", "a  b \n c ", "Straße ÉTÉ 日本語 🎉🎉 naïve", "word " * 3000, "x" * 5000,
             "the same text twice in the table", "the same text twice in the table", "don't we'll I'VE 12345", "<|endoftext|> is text"]


def documents(spark, texts):
    """One row per text; ``score``, ``ids``, ``fp`` and ``length`` only clash."""
    rows = [(i, t, None, "x", 1, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, ids string, fp int, length long")
