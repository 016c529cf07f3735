import os

import corpus_pipeline
import pytest
from tests.conftest import data_root


def stage(name, calls, fails=()):
    def run(spark, docs, folder):
        calls.append(name)
        if name in fails:
            raise RuntimeError("stopped")
        return docs.where(f"doc_id % {name} != 0")
    return str(name), run


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, small, tmp_path, monkeypatch):
    calls, out = [], str(tmp_path / "run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(n, calls, fails=[5]) for n in (2, 3, 5)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, small, out)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(n, calls) for n in (2, 3, 5)])
    left = {r.doc_id for r in corpus_pipeline.run(spark, small, out).collect()}
    assert calls == [2, 3, 5, 5]
    ids = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert left == {i for i in ids if i % 2 and i % 3 and i % 5}


def test_stages_keep_the_columns_of_documents(spark):
    folder = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        left = run_stage(spark, docs, folder)
        assert left.dtypes == docs.dtypes, name
        assert 0 < left.count() <= docs.count(), name
