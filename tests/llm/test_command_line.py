from voltrail.llm.__main__ import main


def test_cli_writes_full_query_result(spark, small_corpus, tmp_path):
    main(["license_findings", f"--data={small_corpus}", f"--output={tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").count() == 1_000
