"""Test packing after a process forks with BLAS threads running, as happens when it launches Spark."""

import os
import subprocess
import sys

SCRIPT = """
import os
import numpy as np
from plaudit.llm.linear_grouping import pack

if not os.fork():
    os._exit(0)
assert len(set(pack(np.arange(1, 1024, 2), 1024, 256))) < 260
"""


def test_packing_many_sizes_does_not_deadlock_after_fork():
    environment = os.environ | {
        "OPENBLAS_NUM_THREADS": "8",
        "PYTHONPATH": os.pathsep.join(sys.path),
    }
    subprocess.run(
        [sys.executable, "-c", SCRIPT], env=environment, timeout=120, check=True
    )
