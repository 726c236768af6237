"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from millrace.sources.folders import read_table
from millrace.workspace import materialize
from tests.helpers import row_multiset, records
from tests.llm.corpus import EDGE_CASE_ROWS, data_folder, generate_text

CLEAN_ROWS = [
    (doc_id, generate_text(100 + doc_id, 60), "en", f"source {doc_id % 3}")
    for doc_id in range(60)
]
DIRTY_ROWS = [
    (70, "12345 ---", "en", "web"),
    (71, CLEAN_ROWS[5][1].upper(), "en", "web"),
    (72, f"{generate_text(50, 40)} {generate_text(51, 20)}", "en", "web"),
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    data_dir = data_folder(
        spark,
        tmp_path,
        CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS,
        [(1, generate_text(51, 20))],
    )
    tables = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize(stage(spark, tables[-1], data_dir), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])

    input_ids, filtered_ids, deduped_ids, clean_ids, mixed_ids, output_ids = (
        row_multiset(table.select("doc_id")) for table in tables
    )
    assert input_ids - filtered_ids == row_multiset(
        [(70,), (900,), (901,), (902,), (904,), (None,)]
    )
    assert filtered_ids - deduped_ids == row_multiset([(71,), (905,)])
    assert deduped_ids - clean_ids == row_multiset([(72,)])
    assert set(mixed_ids) <= set(clean_ids) and mixed_ids.total() > clean_ids.total()
    assert all(copies <= 2 * clean_ids[doc_id] for doc_id, copies in mixed_ids.items())
    assert output_ids == mixed_ids
    assert row_multiset(corpus_pipeline.run(spark, data_dir)) == row_multiset(
        tables[-1]
    )


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, small_dir):
    def interrupt(*_):
        raise InterruptedError

    def run_pipeline(*failing_stages: str):
        stages = [
            (name, interrupt if name in failing_stages else stage)
            for name, stage in corpus_pipeline.STAGES
        ]
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(corpus_pipeline, "STAGES", stages)
            return corpus_pipeline.run_with_checkpoints(
                spark, data_dir, str(tmp_path / "tokens"), checkpoint_dir
            )

    data_dir = data_folder(
        spark, tmp_path / "data", CLEAN_ROWS + DIRTY_ROWS, [(1, generate_text(51, 20))]
    )
    checkpoint_dir = str(tmp_path / "stages")
    with pytest.raises(InterruptedError):
        run_pipeline("decontamination")
    assert row_multiset(
        run_pipeline("language_id", "simhash_near_dedup")
    ) == row_multiset(corpus_pipeline.run(spark, data_dir))
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(
            spark, small_dir, str(tmp_path / "other tokens"), checkpoint_dir
        )


def test_empty_tables(spark, tmp_path):
    assert records(corpus_pipeline.run(spark, data_folder(spark, tmp_path, []))) == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    data_dir = data_folder(
        spark, tmp_path, EDGE_CASE_ROWS, [(1, generate_text(4, 30)), (None, None)]
    )
    docs = read_table(spark, data_dir, "documents")
    input_ids = row_multiset(docs.select("doc_id"))
    output_ids = row_multiset(stage(spark, docs, data_dir).select("doc_id"))
    dropped_ids_by_stage = {
        "language_id": [900, 901, 902, 904, None],
        "simhash_near_dedup": [901, 902, 905, None],
        "decontamination": [906],
        "token_output": [],
    }
    if name in dropped_ids_by_stage:
        assert output_ids == input_ids - row_multiset(
            [(doc_id,) for doc_id in dropped_ids_by_stage[name]]
        )
    else:
        assert output_ids and output_ids <= input_ids + input_ids
