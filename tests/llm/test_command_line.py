from loanloom.llm import jobs
from loanloom.llm.__main__ import main


def test_job_writes_one_row_per_document(spark, tiny_dir, tmp_path):
    main(["token_counts", "--data", tiny_dir, "--output", str(tmp_path / "counts")])
    output_df = spark.read.parquet(str(tmp_path / "counts"))
    assert output_df.columns == ["doc_id", "n_tokens"]
    assert output_df.count() == jobs.documents(spark, tiny_dir).count()
