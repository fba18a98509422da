"""Tests for running corpus jobs through the CLI."""

from panelcast.llm.cli import JOBS, main
from panelcast.session import run_concurrently

COMMAND_OUTPUT_COLUMNS = {
    "redact-pii": "spans",
    "drop-near-duplicates": "text",
    "score-toxicity": "evidence",
    "find-neighbours": "query_id",
    "identify-language": "lang_pred",
    "find-contamination": "hit_spans",
    "tokenize": "ids",
    "remove-repeats": "kept_text",
    "drop-shared-lines": "n_dropped",
    "scan-licenses": "matches",
}


def test_every_job_writes_output(spark, tiny_dir, tmp_path):
    def run_and_check_job(job):
        output_path = str(tmp_path / job)
        main([job, "--input", tiny_dir, "--output", output_path])
        assert (
            spark.read.parquet(output_path).first()[COMMAND_OUTPUT_COLUMNS[job]]
            is not None
        )

    assert COMMAND_OUTPUT_COLUMNS.keys() == JOBS.keys()
    run_concurrently(spark, run_and_check_job, COMMAND_OUTPUT_COLUMNS)
