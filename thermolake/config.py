"""Defaults of the cleaning rules and where jobs keep their files.

Every rule value here is a parameter default of the operators; callers may pass
their own. The values below are the behaviour the load job has always had.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Text values that count as a missing field, compared exactly (case-sensitive,
# untrimmed). The empty string is missing as well. These are the tokens pandas'
# CSV reader treats as missing by default, so exports checked with pandas clean
# the same way here.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Valid temperature range in degrees Celsius, both ends inclusive.
TEMP_MIN = 0.0
TEMP_MAX = 80.0

# Location values kept as they are; anything else becomes NULL.
ALLOWED_LOCATIONS = ("In", "Out")

# Raw export column -> canonical column.
RAW_TO_CANONICAL = {"room_id/id": "device_id", "room_id": "device_id", "out/in": "location", "out_in": "location"}

# Canonical reading columns, in table order (before the key).
CANONICAL_COLUMNS = ("device_id", "noted_date", "temp", "location")

# Longest device id the readings table accepts.
DEVICE_ID_MAX_LEN = 50
LOCATION_MAX_LEN = 10

# The three registered views, the only names a view read accepts.
VIEW_NAMES = ("device_summary", "hourly_profile", "daily_range")

READINGS_TABLE = "temperature_readings"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet file or folder of table `name` inside `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write staged tables and checkpoints to.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; every
    executor can reach it. When the session names none (a local test session),
    a fresh local folder is created and installed as the checkpoint folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="thermolake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    base = shared_dir(spark)
    path = f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for the few places that touch the local file system."""
    return path[len("file:"):] if path.startswith("file:") else path
