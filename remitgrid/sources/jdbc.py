"""Tables kept in a relational database, read and appended through Spark's JDBC source.

``JdbcTableStore`` has the interface of ``TableStore``: loads run unchanged
against database tables; only ``rejected_row``, which belongs to the loads, stays in
files. Reads are split into parallel range queries on a numeric id; appends are staged to files first (so the
returned batch is exactly what was written, even if tasks are retried) and then
written in JDBC batches. The database assigns nothing: ids come from the loads,
which assumes one writer per table, as the loads do for files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from remitgrid.sources.tables import STORE_OWNED_TABLES, TableStore

# Columns that tell rows of a table apart well enough to split its reads, best first.
SPLIT_COLUMNS = ("id", "row_no", "response_id", "branch_id", "bank_id", "payer_id")


def split_column(schema: StructType) -> str | None:
    """The numeric column by which reads of a table are split, if it has one."""
    return next((c for c in SPLIT_COLUMNS if c in schema.fieldNames() and isinstance(schema[c].dataType, LongType)), None)


class JdbcTableStore(TableStore):
    def __init__(
        self,
        spark: SparkSession,
        url: str,
        write_dir: str,
        properties: dict[str, str] | None = None,
        read_partitions: int = 16,
        batch_size: int = 10_000,
    ):
        super().__init__(spark, base_dir=url, write_dir=write_dir)
        self.url = url
        self.properties = dict(properties or {})
        self.read_partitions = read_partitions
        self.batch_size = batch_size

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def base(self, name: str) -> DataFrame:
        """The table as it stands in the database, read in parallel ranges."""
        if name in STORE_OWNED_TABLES:
            return super().base(name)
        schema = self.schema(name)
        columns = ", ".join(schema.fieldNames())
        reader = self._reader().option("dbtable", f"(SELECT {columns} FROM {name}) t")
        if column := split_column(schema):
            bounds = (
                self._reader()
                .option("query", f"SELECT min({column}) AS lo, max({column}) AS hi FROM {name}")
                .load()
                .first()
            )
            if bounds is not None and bounds["lo"] is not None:
                reader = (
                    reader.option("partitionColumn", column)
                    .option("lowerBound", int(bounds["lo"]))
                    .option("upperBound", int(bounds["hi"]) + 1)
                    .option("numPartitions", self.read_partitions)
                )
        df = reader.load()
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])

    def appended(self, name: str) -> DataFrame | None:
        # Appends go into the database table itself, so ``base`` already holds them.
        return super().appended(name) if name in STORE_OWNED_TABLES else None

    def append(self, name: str, rows: DataFrame, batch_id: str | None = None) -> DataFrame:
        if name in STORE_OWNED_TABLES:
            return super().append(name, rows, batch_id)
        schema = self.schema(name)
        staged = self.stage(rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema]))
        writer = staged.write.format("jdbc").mode("append").option("url", self.url).option("dbtable", name)
        writer = writer.option("batchsize", self.batch_size)
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        writer.save()
        return staged
