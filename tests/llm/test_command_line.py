import subprocess
import sys

from pyspark import cloudpickle

from playtally.llm import (
    html_extraction,
    language_id,
    shingles,
    url_filter,
    warc_format,
)
from playtally.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, small_data, tmp_path):
    main(["page_main_text", "--data", small_data, "--output", f"{tmp_path}/texts"])
    pages = spark.read.parquet(f"{small_data}/pages.parquet")
    assert spark.read.parquet(f"{tmp_path}/texts").count() == pages.count()


def test_executor_code_unpickles_without_package_installed():
    classes = (
        language_id.TrigramModel,
        shingles.Shingles,
        shingles.MinHashPruner,
        url_filter.RuleIndex,
    )
    pickled = cloudpickle.dumps(
        (*classes, html_extraction.main_text, warc_format.salvage)
    )
    program = "import pickle, sys; sys.modules['playtally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", program], input=pickled, check=True, timeout=120
    )
