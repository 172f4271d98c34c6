"""Executors run the corpus operators without having the library on their path."""

from __future__ import annotations

import subprocess
import sys
import textwrap

from conftest import ROOT, data_dir


def test_operators_run_from_another_folder(tmp_path):
    code = f"""
        import os, sys
        import pyspark
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
                 .config("spark.checkpoint.dir", {str(tmp_path)!r}).getOrCreate())
        spark.range(1).rdd.map(lambda x: x).count()  # the workers' path is fixed before the library's is added
        sys.path.insert(0, {ROOT!r})
        from quotewise.llm import decontamination, language, licenses, near_duplicates, packing, token_counts, toxicity, vector_codes, warc
        base = {data_dir("sf0.001")!r}
        for query in (token_counts.document_token_counts, licenses.document_licenses, toxicity.document_toxicity, near_duplicates.near_duplicate_documents,
                      language.document_languages, decontamination.contaminated_documents, vector_codes.coded_embeddings, packing.packed_documents):
            assert query(spark, base).count() > 0, query
            query(spark, base).write.format("noop").mode("overwrite").save()
        import gzip
        open("one.warc.gz", "wb").write(gzip.compress(warc.encode_header("response", "urn:x:1", 2) + b"ok" + b"\\r\\n\\r\\n"))
        assert warc.normalise_archives(warc.archive_list(spark, [os.path.abspath("one.warc.gz")]), os.path.abspath("out")).count() == 1
    """
    subprocess.run([sys.executable, "-c", textwrap.dedent(code)], check=True, cwd=tmp_path, timeout=900)
