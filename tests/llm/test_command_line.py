import pyarrow.parquet as pq

from leadloom.llm.__main__ import main
from tests.llm.support import write_corpus


def test_cli_runs_job_and_exports_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(7, "the information")])
    main(["word_piece_counts", data_dir, "--export", str(tmp_path / "counts")])
    counts = pq.read_table(tmp_path / "counts").to_pylist()
    assert counts == [{"doc_id": 7, "n_words": 2, "n_tokens": 2, "n_unknown": 0}]
