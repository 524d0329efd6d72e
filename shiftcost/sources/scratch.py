"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shiftcost.sources.files import Folder

# Disabling dictionary encoding speeds up writes. It also keeps repeated values from understating
# the data size, which makes file size a more reliable basis for broadcast join decisions.
SCRATCH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


class ScratchFolder(Folder):
    """A new, uniquely named directory. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"shiftcost-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._fs.mkdirs(self._locate())

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._locate())
        self._fs.delete(self._locate(), True)


class Scratch(ScratchFolder):
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the application ends or, when used in a ``with`` block, until the block does.
    """

    write_options = SCRATCH_WRITE_OPTIONS

    def __init__(self, spark: SparkSession):
        super().__init__(spark, _get_scratch_root(spark))
        self._spark = spark
        self._fs.deleteOnExit(self._locate())

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate lineage and get size statistics."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.options(**self.write_options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in its own scratch directory, which is deleted on application exit."""
    return Scratch(df.sparkSession).keep(df)
