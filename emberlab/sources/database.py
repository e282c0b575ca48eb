"""JDBC reads and writes for relational databases."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark import SparkFiles
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JDBC_URL_KEY = "spark.emberlab.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC database that is read and written by at most `connections` concurrent tasks."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    connections: int = 4

    @classmethod
    def of_session(cls, spark: SparkSession, local_db_name: str) -> Database:
        """Return the database configured by `spark.emberlab.jdbc.url`.

        If the URL is unset, a local session falls back to the in-memory Derby database `local_db_name`, which is
        visible only within its own process.
        """
        if url := spark.conf.get(JDBC_URL_KEY, None):
            return cls(spark, url)
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {JDBC_URL_KEY} to a database that all executors can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{SparkFiles.getRootDirectory()}/derby.log"
        )
        return cls(spark, f"jdbc:derby:memory:{local_db_name};create=true")

    def load(
        self,
        df: DataFrame,
        table: str,
        partition_col: str,
        batch_size: int = 50,
        max_attempts: int = 3,
    ) -> None:
        """Create `table` and insert `df` in batches. This is a no-op if the table already holds exactly these rows.

        Each task commits once, but is retried if its executor is lost just after the commit, which duplicates rows.
        The write is therefore verified by checksum. On a mismatch, a table created by this call is overwritten,
        while a pre-existing table is left unchanged and an error is raised. The verification read is partitioned
        by a modulo of `partition_col`, which must be a non-null integer column.
        """
        writer = df.write.options(batchsize=batch_size, numPartitions=self.connections)
        expected = _compute_checksum(df)
        for attempt in range(max_attempts):
            created_table = True
            try:
                writer.jdbc(
                    self.url,
                    table,
                    "overwrite" if attempt else "errorifexists",
                    self.properties,
                )
            except AnalysisException as error:
                if "already exists" not in str(error):
                    raise
                created_table = False
            if (
                actual := _compute_checksum(self._read(table, "1 = 1", partition_col))
            ) == expected:
                return
            if not created_table:
                break
        raise RuntimeError(
            f"table {table} holds {actual[0]} rows that are not the {expected[0]} to be loaded"
        )

    def select_equal(
        self, table: str, column: str, value: str, partition_col: str
    ) -> DataFrame:
        """Return the rows where `column` exactly matches `value`, pushing the predicate down to the database.

        The read is partitioned by a modulo of `partition_col`, which must be a non-null integer column. Uses LIKE
        because = ignores trailing spaces in some databases and is unsupported for long text types in others.
        """
        pattern = re.sub(r"([!%_])", r"!\1", value).replace("'", "''")
        return self._read(
            table, f"{self._quoted(column)} LIKE '{pattern}' ESCAPE '!'", partition_col
        )

    def _read(self, table: str, condition: str, partition_col: str) -> DataFrame:
        partition_expr = f"ABS(MOD({self._quoted(partition_col)}, {self.connections}))"
        predicates = [
            f"{condition} AND {partition_expr} = {partition_id}"
            for partition_id in range(self.connections)
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)


def _compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of the row hashes."""
    return tuple(
        df.agg(
            F.count("*"),
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)")),
        ).first()
    )
