"""Worker code must run on executors that do not have this package on their path."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parent.parent

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    from trendlake.operators.models import model_apply
    from trendlake.operators.retrieval import top_k_exact

    spark = (
        SparkSession.builder.master("local[2]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .getOrCreate()
    )
    docs = spark.createDataFrame(
        [("d1", "linen summer dress"), ("d2", "wool winter coat"), ("d3", "linen shirt")],
        "document_id string, document_text string",
    )
    briefs = spark.createDataFrame([("r1", "summer linen"), ("r2", "winter coat")], "request_id string, brief_clean string")
    ranked = top_k_exact(briefs, docs, k=1).collect()
    answered = model_apply(spark.createDataFrame([("r1", "hello")], "request_id string, prompt string")).collect()
    print("RESULT", sorted((r.request_id, r.document_id) for r in ranked), len(answered))
    spark.stop()
    """
)


def test_worker_code_runs_without_the_package_on_the_executor_path(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = tmp_path / "job.py"
    script.write_text(SCRIPT.format(repo=str(REPO)))
    done = subprocess.run(
        [sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    lines = [line for line in done.stdout.splitlines() if line.startswith("RESULT")]
    assert lines == ["RESULT [('r1', 'd1'), ('r2', 'd2')] 1"], done.stderr[-3000:]
