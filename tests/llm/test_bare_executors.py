"""Test that every built-in query runs on executors that can't import the package."""

import inspect
import json
import os
import subprocess
import sys
from pathlib import Path

from offerloom import build_session
from offerloom.llm import queries


def count_rows(data_dir: str) -> None:
    spark = build_session(
        "local[4]",
        {"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": "shared"},
    )
    row_counts = {}
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
            and query is not queries.read_table
        ):
            row_counts[name] = len(query(spark, data_dir).collect())
    print(json.dumps(row_counts))


def test_queries_run_without_package_installed_on_executors(sample_dir, tmp_path):
    # Python workers inherit the working directory and environment, but not this sys.path entry.
    script = f"import sys; sys.path.append(sys.argv[1]); from {__name__} import count_rows; count_rows(sys.argv[2])"
    command = [
        sys.executable,
        "-c",
        script,
        Path(__file__).parents[2],
        Path(sample_dir).with_name("sf0.001"),
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert result.returncode == 0, result.stderr[-3_000:]
    row_counts = json.loads(result.stdout.splitlines()[-1])
    assert len(row_counts) == 13 and all(row_counts.values())
