from gaintree.llm.__main__ import main
from tests.helpers import assert_rows
from tests.llm.corpora import make_documents_df


def test_job_writes_result_to_output_directory(spark, tmp_path):
    make_documents_df(spark, [(1, "same"), (2, "Same")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_duplicates", str(tmp_path), f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "kept"),
        [(1, False), (2, True)],
    )
