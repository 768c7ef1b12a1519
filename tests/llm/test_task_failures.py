"""Tests that operator output is unchanged when tasks fail while writing an intermediate table."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from orderweir.llm.credentials import redact_secrets
from orderweir.llm.mixing import MixConfig, mix_documents
from orderweir.llm.near_duplicates import drop_near_duplicates
from orderweir.llm.sharding import assign_shards, text_size
from tests.llm.corpus import documents, prose
from tests.support import rows

OPERATORS = {
    "mixing": lambda docs: mix_documents(docs, MixConfig((5, 2, 1)), 1.5),
    "sharding": lambda docs: assign_shards(docs, 4, text_size()),
    "secrets": redact_secrets,
    "near duplicates": drop_near_duplicates,
}


def make_fail_once_writer(marker_path):
    """Return a `DataFrame.write` replacement whose tasks fail once after emitting all rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise RuntimeError("the executor was lost")

    return property(
        lambda df: DataFrameWriter(df.mapInArrow(fail_first_attempt, df.schema))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, tmp_path, monkeypatch, name):
    # The tokens are fake test credentials.
    entries = [
        (n, f"{prose(80, n % 20)} token=x7Kq2m{n:04}", "abcd"[n % 4]) for n in range(60)
    ]
    docs = documents(spark, entries).coalesce(2)
    expected = rows(OPERATORS[name](docs))
    monkeypatch.setattr(type(docs), "write", make_fail_once_writer(tmp_path / "died"))
    assert rows(OPERATORS[name](docs)) == expected != rows(docs)
    assert (tmp_path / "died").exists()
