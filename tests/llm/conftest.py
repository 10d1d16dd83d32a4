from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def documents(spark) -> Callable[..., DataFrame]:
    """Return a document DataFrame factory. IDs default to 0, 1, ...; kwargs add string columns."""

    def create_documents(
        texts: Sequence, ids: Sequence | None = None, **extra_columns: Sequence
    ) -> DataFrame:
        columns = {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **{
                name: pa.array(values, pa.string())
                for name, values in extra_columns.items()
            },
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(3)

    return create_documents


@pytest.fixture
def tiny_batches(setting) -> None:
    """Reduce the Arrow batch size so that groups span batch boundaries."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture
def no_broadcasts(setting) -> None:
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
