"""Stages of the corpus preparation over rows that share a doc_id or have none."""

import pyarrow as pa
import pytest

from corpus_pipeline import  run, stage
from tallyloom.llm.mixing import take


def test_stages_hand_few_texts_to_python_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        seen = stage(lambda spark, docs, tables_dir: docs.mapInArrow(sizes, "n long"))(spark, spark.range(0, 5000, 1, 1), "")
        rows = [r.n for r in seen.collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sum(rows) == 5000 and max(rows) <= 1000
