import pyarrow.parquet as pq
import pytest

from drivelake.llm.__main__ import main


@pytest.mark.parametrize(
    "job",
    [
        "quality_rules",
        "quality_grades",
        "line_dedup",
        "substring_dedup",
        "near_duplicates",
    ],
)
def test_job_writes_one_row_per_document(spark, tiny_dir, tmp_path, job):
    main([job, tiny_dir, f"{tmp_path}/out"], spark)
    output_ids, input_ids = (
        pq.read_table(path)["doc_id"]
        for path in (f"{tmp_path}/out", f"{tiny_dir}/documents.parquet")
    )
    assert sorted(output_ids.to_pylist()) == sorted(input_ids.to_pylist())
