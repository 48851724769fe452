from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parents[1]
# Python workers start from the JVM's environment; make the package importable there.
os.environ["PYTHONPATH"] = f"{REPO}{os.pathsep}{os.environ.get('PYTHONPATH', '')}"
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="remitgrid-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("remitgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def base_dir(tmp_path):
    """An empty folder to hold hand-built ``<table>.parquet`` inputs."""
    path = tmp_path / "tables"
    path.mkdir()
    return path


def write_tables(spark, folder: Path, **rows_by_table) -> str:
    """Write small tables with their declared schemas; return the folder."""
    from remitgrid import schemas

    for name, rows in rows_by_table.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
