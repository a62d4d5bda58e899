import pytest
from pyspark.sql import Row


@pytest.fixture(scope="session")
def rows(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) tuples."""

    def build(items, extra=None):
        data = [Row(doc_id=i[0], text=i[1], lang=None, source=i[2] if len(i) > 2 else "a", n_chars=None) for i in items]
        df = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
        for name, value in (extra or {}).items():
            df = df.selectExpr("*", f"{value} AS `{name}`")
        return df

    return build
