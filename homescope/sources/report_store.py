"""Where report tables live: a folder of Parquet tables or a JDBC database.

Connection settings come from configuration, never from code: a
``ReportStore`` is built from explicit arguments or from the session's
``spark.homescope.reports.*`` settings (``path``, or ``url`` with ``user``,
``password`` and ``driver``). Writes replace the table's contents, so a
rerun never duplicates a report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

CONF_PREFIX = "spark.homescope.reports."


class MissingReport(LookupError):
    """A report table that was asked for does not exist."""


@dataclass
class ReportStore:
    path: str | None = None
    url: str | None = None
    properties: dict = field(default_factory=dict)

    @classmethod
    def from_conf(cls, spark: SparkSession) -> "ReportStore":
        conf = spark.conf
        path = conf.get(CONF_PREFIX + "path", None)
        url = conf.get(CONF_PREFIX + "url", None)
        props = {}
        for key in ("user", "password", "driver"):
            v = conf.get(CONF_PREFIX + key, None)
            if v:
                props[key] = v
        if not path and not url:
            raise ValueError(f"set {CONF_PREFIX}path or {CONF_PREFIX}url")
        return cls(path=path, url=url, properties=props)

    def _table_path(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", writers: int | None = 1) -> None:
        """Store ``df`` as table ``name``; ``writers`` narrows the write to that many tasks."""
        out = df.coalesce(writers) if writers else df
        if self.url:
            opts = dict(self.properties)
            if mode == "overwrite":
                opts["truncate"] = "true"
            out.write.mode(mode).jdbc(self.url, name, properties=opts)
        else:
            out.write.mode(mode).parquet(self._table_path(name))

    def write_all(self, tables: dict[str, DataFrame], mode: str = "overwrite", writers: int | None = 1) -> None:
        """Store several tables; the writes are independent jobs, submitted concurrently."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
            futures = [pool.submit(self.write, df, name, mode, writers) for name, df in tables.items()]
            for f in futures:
                f.result()

    def read(self, spark: SparkSession, name: str, columns=None, order_by=None) -> DataFrame:
        """The stored table ``name``; raises ``MissingReport`` when it does not exist.

        ``columns`` selects columns and ``order_by`` sorts (a table has no order
        of its own, so readers that need one ask for it).
        """
        df = self._read(spark, name)
        if columns:
            df = df.select(*columns)
        if order_by:
            df = df.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
        return df

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        try:
            if self.url:
                opts = dict(self.properties)
                opts["pushDownPredicate"] = "false"
                df = spark.read.jdbc(self.url, name, properties=opts)
            else:
                df = spark.read.parquet(self._table_path(name))
            df.schema  # resolves the source now, so a missing table fails here
            return df
        except AnalysisException as e:
            raise MissingReport(name) from e
        except Exception as e:  # JDBC drivers raise their own errors for a missing table
            if self.url:
                raise MissingReport(name) from e
            raise

    def read_or_default(self, spark: SparkSession, name: str, default: DataFrame | None) -> tuple[DataFrame, bool]:
        """The stored table, or ``default`` when it is missing and a default is given.

        Returns the rows and whether they are the fallback.
        """
        try:
            return self.read(spark, name), False
        except MissingReport:
            if default is None:
                raise
            return default, True
