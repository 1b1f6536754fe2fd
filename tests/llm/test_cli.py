"""Tests for the corpus query CLI."""

import pytest
from pyspark.errors import AnalysisException

from spinledger.llm.cli import QUERIES, main
from tests.llm.corpus import write_documents
from tests.support import collect_sorted_rows


def test_query_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    write_documents(tmp_path, [(1, "Released under the MIT License."), (2, None)])
    args = [
        "license_scan",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "result"),
    ]
    main(args, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args, spark)
    assert collect_sorted_rows(spark.read.parquet(args[-1]), "doc_id", "licenses") == [
        (1, "MIT"),
        (2, ""),
    ]


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)
