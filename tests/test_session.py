"""Checkpoint folder resolution when the session names none."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent("""
    from shoplens.session import build_session, checkpoint_root
    spark = build_session("local[2]")
    try:
        checkpoint_root(spark)
    except RuntimeError as error:
        print("refused:", error)
""")


def test_session_without_checkpoint_setting_is_refused(tmp_path):
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path), PYTHONPATH=ROOT)
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True,
                          text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "refused: spark.checkpoint.dir is not set" in done.stdout
