from __future__ import annotations

import os
import random
import subprocess
import sys

from rows import documents, sentence

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from tillflow.llm import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
print("texts:", jobs.benchmark_leaks(spark, sys.argv[2]).count(), sum(r.contaminated for r in jobs.benchmark_leaks(spark, sys.argv[2]).collect()))
"""


def test_jobs_run_from_another_folder(spark, tmp_dir):
    rng = random.Random(1)
    texts = [sentence(rng, 30) for _ in range(5)]
    documents(spark, [(i, t, "a") for i, t in enumerate(texts)]).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([("q", texts[0])], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    library = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = {k: v for k, v in os.environ.items() if not k.startswith(("PYTHONPATH", "SPARK", "PYSPARK"))}
    done = subprocess.run([sys.executable, "-c", SCRIPT, library, tmp_dir], cwd=tmp_dir, env=environment, capture_output=True, text=True, timeout=300)
    assert "texts: 5 1" in done.stdout, done.stderr[-2000:]
