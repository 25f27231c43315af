"""Test plans in a fresh process, as they run from the command line."""

import json
import subprocess
import sys
from datetime import timedelta

from brookmill.plans.delivery_sql import LATENESS_ALLOWANCE_LOSSES
from tests.support import Dataset, utc_timestamp

_FIRST_PLAN_SCRIPT = """
import json
import sys

from brookmill.plans.delivery import lateness_allowance_losses
from brookmill.session import build_session

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "4"})
print(json.dumps([row.asDict() for row in sorted(lateness_allowance_losses(spark, sys.argv[1]).collect())]))
"""


def test_lateness_allowance_losses_runs_in_fresh_process(tmp_path, pytestconfig):
    arrival_times = [utc_timestamp("12:00") + timedelta(minutes=n) for n in range(400)]
    messages = [
        (n, 1, arrival - timedelta(minutes=n % 7 * 25), arrival, None)
        for n, arrival in enumerate(arrival_times)
    ]
    dataset = Dataset.build(tmp_path, {"topic_messages": messages})
    command = [sys.executable, "-c", _FIRST_PLAN_SCRIPT, dataset.path]
    result = subprocess.run(
        command,
        cwd=pytestconfig.rootpath,
        capture_output=True,
        text=True,
        timeout=300,
        check=False,
    )
    assert result.returncode == 0, result.stderr
    expected = dataset.records(
        f"FROM ({LATENESS_ALLOWANCE_LOSSES}) ORDER BY allowance_seconds"
    )
    assert json.loads(result.stdout.splitlines()[-1]) == expected
    assert expected[0]["lost_rows"] > 0
