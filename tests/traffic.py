"""Measure a job's shuffle writes from the event log of a dedicated Spark session."""

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

from titlekit.jobs import JOBS
from titlekit.session import build_session


def measure_shuffle_writes(
    job_name: str, data_dir: str, log_dir: Path, conf_overrides: dict[str, str]
) -> Counter:
    """The job's ``Shuffle Bytes Written`` and ``Shuffle Records Written``."""
    log_dir.mkdir()
    conf = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    command = [
        sys.executable,
        "-m",
        __name__,
        job_name,
        data_dir,
        json.dumps(conf | conf_overrides),
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)

    (event_log,) = log_dir.glob("local-*")
    totals = Counter()
    for line in event_log.read_text().splitlines():
        totals.update(
            json.loads(line).get("Task Metrics", {}).get("Shuffle Write Metrics", {})
        )
    return totals


if __name__ == "__main__":
    with build_session(conf=json.loads(sys.argv[3])) as spark:
        JOBS[sys.argv[1]](spark, sys.argv[2]).write.format("noop").mode(
            "overwrite"
        ).save()
