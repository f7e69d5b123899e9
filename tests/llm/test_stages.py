"""Tests for stage checkpointing, resuming a run, and the CLI."""

from __future__ import annotations

import pytest

from tests.llm.corpora import documents, write_tables
from tests.support import collect_tuples
from tillroll.llm.__main__ import main
from tillroll.llm.stages import run_into_folder


def test_resume_reruns_only_missing_or_stale_stages(spark, tmp_path):
    executed, failing_ids = [], {2}

    def make_filter_stage(doc_id):
        def stage(spark, docs, data_dir):
            if doc_id in failing_ids:
                raise OSError("made-up crash")
            executed.append(doc_id)
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    def write_input(*ids):
        return write_tables(
            tmp_path, documents=documents(spark, [(doc_id, "text") for doc_id in ids])
        )

    def run(resume):
        executed.clear()
        stages = [make_filter_stage(1), make_filter_stage(2)]
        output_dir = str(tmp_path / "out")
        return sorted(
            collect_tuples(
                run_into_folder(spark, stages, data_dir, output_dir, resume).drop(
                    "text"
                )
            )
        )

    data_dir = write_input(1, 2, 3)
    with pytest.raises(OSError, match="made-up"):
        run(resume=False)
    failing_ids.clear()
    assert run(resume=True) == [(3,)] and executed == [2]
    assert spark.read.parquet(str(tmp_path / "out" / "without_1")).count() == 2
    assert run(resume=True) == [(3,)] and executed == []
    assert run(resume=False) == [(3,)] and executed == [1, 2]

    # If a run on new input fails before stage 2 completes, its stale output must not be reused.
    write_input(1, 2, 3, 4)
    failing_ids.add(2)
    with pytest.raises(OSError, match="made-up"):
        run(resume=True)
    failing_ids.clear()
    assert run(resume=True) == [(3,), (4,)] and executed == [2]


def test_cli_writes_job_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=documents(spark, [(1, "All rights reserved.")])
    )
    main(["license_scan", data_dir, str(tmp_path / "out")])
    result = spark.read.parquet(str(tmp_path / "out"))
    assert collect_tuples(result.select("doc_id", "labels")) == [(1, "reserved")]
