from __future__ import annotations

from deskloom.llm.__main__ import main
from tests.llm.corpus import documents
from tests.support import collect_sorted


def test_writes_query_result_as_parquet(spark, tmp_path, output):
    documents(spark, ["All rights reserved."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["license_report", str(tmp_path), output])
    assert collect_sorted(spark.read.parquet(output), "doc_id", "labels") == [
        (0, "reserved")
    ]
