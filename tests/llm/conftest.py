import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, with an id from 0 and a column no operator reads."""

    def build(texts, **columns):
        names = ", ".join(f"{k} string" for k in columns)
        rows = [(k, t, "extra", *more) for k, (t, *more) in enumerate(zip(texts, *columns.values(), strict=True))]
        return spark.createDataFrame(rows, f"doc_id long, text string, kept string{', ' + names if names else ''}")

    return build
