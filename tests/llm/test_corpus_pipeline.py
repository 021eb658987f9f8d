"""The whole corpus pipeline on a small table with planted copies, leaks and odd rows."""

import os

import corpus_pipeline
from snapfeed.session import run_folder
from tests.conftest import data_root


def test_pipeline_drops_copies_and_leaks_and_keeps_the_rest(spark):
    source = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    benchmark = spark.read.parquet(f"{source}/benchmark.parquet")
    item = max((r.text for r in benchmark.collect() if r.text), key=len)
    clean = next(r for r in docs.orderBy("doc_id").collect() if r.text and 100 < len(r.text.split()) < 400)
    planted = [(900_001, clean.text), (900_002, clean.text + "\n" + item), (900_003, None), (900_004, ""), (900_004, "")]
    rows = [(i, t, clean.lang, clean.source, len(t or "")) for i, t in planted]
    root = run_folder(spark, "test-corpus")
    docs.union(spark.createDataFrame(rows, docs.schema)).write.parquet(f"{root}/documents.parquet")
    benchmark.write.parquet(f"{root}/benchmark.parquet")
    got = corpus_pipeline.run(spark, root).collect()
    ids = [r.doc_id for r in got]
    assert len(ids) == len(set(ids)) and all(r.exact is not None and r.n_tokens == len(r.ids) for r in got)
    # Which one of two equal texts stays is open.
    assert len({clean.doc_id, 900_001} & set(ids)) == 1 and 900_002 not in ids
    assert len(ids) > docs.count() / 2
