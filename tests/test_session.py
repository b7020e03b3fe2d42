"""Jobs that stage data run in a session that names no checkpoint folder."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from pagemill.session import build_session, checkpoint_root, stage, stage_table
spark = build_session("local[2]", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert stage(spark.range(3)).count() == 3 and stage_table(spark.range(4)).count() == 4
assert checkpoint_root(spark) == checkpoint_root(spark)
from pagemill.plans import records
assert records.write_search_records(spark, sys.argv[1]).count() > 0
"""


def test_without_a_preset_checkpoint_folder(data_dir, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path), "PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", SCRIPT, os.path.join(data_dir, "sf0.001")], env=env,
                         capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
