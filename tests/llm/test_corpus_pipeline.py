"""Every stage of the pipeline in turn, on given documents and on odd ones."""

from __future__ import annotations

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES, run


def test_stages(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, odd_dir)
        result.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        assert docs.columns == COLUMNS or number == len(STAGES) - 1
    raw, good, regular, different, mixed, encoded = counts
    assert raw > good > regular > different > 0 and mixed == encoded > 0
    assert docs.where("n_pieces <> size(ids) or n_pieces = 0").count() == 0


def test_run_gives_the_last_stage(spark, sf001):
    assert corpus_pipeline.STAGES[-1][0] == "piece encoding"
    assert run(spark, sf001).where("n_pieces > 0").count() > 0
