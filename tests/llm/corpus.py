"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def documents(spark, data):
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else "web",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in data
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA))


def random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(count, seed):
    return " ".join(random_words(count, seed))


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clutter") for name in names})


def stored(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
