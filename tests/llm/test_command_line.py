import pytest

from obsflow.llm import jobs
from obsflow.llm.__main__ import main
from tests.support import assert_same_rows, to_tuples


def test_writes_job_output_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    output = str(tmp_path / "sequences")
    main(["packed_sequences", "--data", sample_dir, "--output", output])
    with pytest.raises(SystemExit, match="2"):
        main(["quality_scores", "--data", sample_dir, "--output", output])
    expected = to_tuples(jobs.packed_sequences(spark, sample_dir))
    assert_same_rows(to_tuples(spark.read.parquet(output)), expected)
