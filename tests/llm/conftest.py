import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: plain prose, copies, near copies, NULLs in every
    column, an empty text, one long word, and a column that clashes with those
    the operators add."""
    prose = " ".join(f"word{i * i % 97} walks{i % 13}" for i in range(120))
    rows = [
        (1, prose, "en", "a", 10, "x"),
        (2, prose, "en", "a", 10, None),
        (3, prose + " end", "en", "b", None, "x"),
        (4, None, None, None, None, None),
        (5, "", "en", "b", 0, "x"),
        (6, "ÉTÉ  \t twice\ntwice", "fr", "é", 3, "x"),
        (7, "q" * 3000, "en", "a", 3000, "x"),
        (8, "one", "en", None, 3, "x"),
        (9, "before " + prose[:700] + " after", "en", "c", 1, "x"),
        (9, "before " + prose[:700] + " after", "en", "c", 1, "x"),
        (None, "no id here", "en", "c", 1, "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
