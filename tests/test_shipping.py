"""Python workers import the package even when it is only on the driver's
path, as under a scheduler started outside the repository."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = f"""
import sys
sys.path.insert(0, {ROOT!r})
from pagemill.session import build_session
from pagemill.sinks.objects import write_objects
spark = build_session("local[2]", shuffle_partitions=2)
df = spark.createDataFrame([("b", "k/x.bin", bytearray(b"made-up bytes"))], "bucket string, key string, data binary")
write_objects(df, "folder:" + sys.argv[1])
spark.stop()
"""


def test_object_writes_from_another_working_directory(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path / "store")], cwd=str(tmp_path),
                            env=env, capture_output=True, text=True, timeout=600)
    assert result.returncode == 0, result.stderr[-2000:]
    assert (tmp_path / "store" / "b" / "k" / "x.bin").read_bytes() == b"made-up bytes"
