import os
import subprocess
import sys


def test_submitted_settings_hold():
    code = ("from plume.session import job_session; s = job_session('job');"
            "print('found', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    given = "--master local[2] --conf spark.sql.shuffle.partitions=3 --conf spark.ui.enabled=false pyspark-shell"
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYSPARK_SUBMIT_ARGS": given},
                         capture_output=True, text=True, timeout=120).stdout
    assert "found local[2] 3" in out
