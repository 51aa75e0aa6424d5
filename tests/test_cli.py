import os
import tempfile

from billspark.__main__ import main


def test_runs_a_job_to_a_new_folder(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "summary")
    main(["revenue_summary", sf001, "--out", out])
    assert spark.read.parquet(out).count() > 0
