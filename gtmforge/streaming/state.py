"""Stored rows, one per key, in hash buckets of which an update rewrites only those it touches.

A state lives in a folder.  Each update writes the whole new content of its
buckets to a folder of its own and is then recorded in the table ``updates``,
one row per bucket; the newest row names the folder that holds a bucket.  An
update that fails before that is without effect, readers of an earlier state go on
undisturbed, and replaying an update changes nothing, because only versions newer than the stored ones
are taken in.  One job at a time may update a state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gtmforge.operators.cleaning import latest
from gtmforge.sources.warehouse import ensure_database, quoted

BUCKET = "bucket"
UPDATES = "number long, bucket int, buckets int, folder string, synced_to timestamp_ntz, noted boolean"


class BucketedState:
    """The newest version per ``key`` of rows with ``schema``, by the time in column ``version``.

    A new state is divided into ``buckets``; choose them so that one bucket of
    the full table is written quickly.  An existing state keeps its number.
    """

    def __init__(self, spark: SparkSession, home: str, schema: T.StructType, key: str, version: str, buckets: int = 64):
        self.spark, self.home, self.schema, self.key, self.version = spark, home.rstrip("/"), schema, key, version
        self._load(buckets)

    def _load(self, buckets: int) -> None:
        """Read the list of updates: the folder of each bucket, the newest stored time and the number of updates."""
        updates = self._updates()
        newest = updates.groupBy(BUCKET).agg(F.max_by("folder", "number").alias("folder")).collect()
        self.folders = {r[BUCKET]: r["folder"] for r in newest}
        self.number, self.buckets, self.synced_to = updates.agg(
            F.coalesce(F.max("number"), F.lit(0)), F.coalesce(F.max("buckets"), F.lit(buckets)), F.max("synced_to")).first()

    def _updates(self) -> DataFrame:
        try:
            return self.spark.read.schema(UPDATES).parquet(f"{self.home}/updates")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            # Nothing was stored yet.
            return self.spark.createDataFrame([], UPDATES)

    def _path(self, bucket: int) -> str:
        return f"{self.home}/{self.folders[bucket]}/{BUCKET}={bucket}"

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The stored rows, or those of some buckets."""
        paths = [self._path(b) for b in sorted(self.folders) if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def newer(self, rows: DataFrame) -> DataFrame:
        """Key, version and bucket of those ``rows`` that are newer than the stored version or whose key is not stored.

        Only key and time are read, and of the stored rows only the buckets concerned.
        """
        rows = self._bucketed(rows.select(self.key, self.version))
        if not self.folders:
            return rows
        concerned = [r[BUCKET] for r in rows.select(BUCKET).distinct().collect()]
        stored = self.read(concerned).select(F.col(self.key).alias("__key"), F.col(self.version).alias("__version"),
                                             F.lit(True).alias("__known"))
        newer = F.col("__known").isNull() | F.coalesce(F.col(self.version) > F.col("__version"),
                                                       F.col(self.version).isNotNull() & F.col("__version").isNull())
        return (rows.join(stored, F.col(self.key).eqNullSafe(F.col("__key")), "left").where(newer)
                .select(self.key, self.version, BUCKET))

    def fold(self, rows: DataFrame, notes: DataFrame | None = None) -> list[int]:
        """Take in ``rows`` and return the buckets that were rewritten.

        ``rows`` are read more than once, whole only for the buckets that change, and then moved once, to
        their bucket.  ``notes`` are stored with the update and count only if it succeeds.
        """
        touched = {r[BUCKET]: r["synced"] for r in
                   self.newer(rows).groupBy(BUCKET).agg(F.max(self.version).alias("synced")).collect()}
        if not touched:
            return []
        # Of equally new versions the stored one stays.
        merged = (rows.select(*self.schema.names, F.lit(True).alias("__arrived"))
                  .unionByName(self.read(list(touched)).withColumn("__arrived", F.lit(False))))
        folder = f"update-{self.number + 1}-{uuid.uuid4().hex}"
        (latest(self._bucketed(merged).where(F.col(BUCKET).isin(list(touched))).repartition(BUCKET),
                (BUCKET, self.key), self.version, ("__arrived",))
         .drop("__arrived").write.partitionBy(BUCKET).parquet(f"{self.home}/{folder}"))
        if notes is not None:
            notes.write.parquet(f"{self.home}/notes/{folder}")
        (self.spark.createDataFrame([(self.number + 1, b, self.buckets, folder, synced, notes is not None)
                                     for b, synced in touched.items()], UPDATES)
         .coalesce(1).write.mode("append").parquet(f"{self.home}/updates"))
        self._load(self.buckets)
        return sorted(touched)

    def notes(self) -> DataFrame | None:
        """The notes of all updates, or None if there are none."""
        folders = [r.folder for r in self._updates().where("noted").select("folder").distinct().collect()]
        return self.spark.read.parquet(*[f"{self.home}/notes/{f}" for f in folders]) if folders else None

    def publish(self, qualified: str, description: str, comments: dict[str, str]) -> None:
        """Show the state as a table, partitioned by bucket; only partitions that moved are changed.

        Readers may see some buckets of an update before others, but each bucket whole.
        """
        spark, source = self.spark, "gtmforge.state"
        ensure_database(spark, qualified.split(".")[0])
        if spark.catalog.tableExists(qualified):
            properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
            if properties.get(source) != self.home:
                # Dropping an external table removes its catalog entry only.
                spark.sql(f"DROP TABLE {qualified}")
        if not spark.catalog.tableExists(qualified):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()} COMMENT '{quoted(comments.get(f.name, ''))}'"
                                for f in self.schema)
            spark.sql(f"CREATE TABLE {qualified} ({columns}, {BUCKET} int COMMENT 'Hash bucket of the key.') USING parquet "
                      f"PARTITIONED BY ({BUCKET}) LOCATION '{quoted(self.home)}/table' COMMENT '{quoted(description)}' "
                      f"TBLPROPERTIES ('{source}' = '{quoted(self.home)}')")
        properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        moved = [b for b in sorted(self.folders) if properties.get(f"{source}.{b}") != self.folders[b]]
        if moved:
            known = [b for b in moved if f"{source}.{b}" in properties]
            added = " ".join(f"PARTITION ({BUCKET} = {b}) LOCATION '{quoted(self._path(b))}'" for b in moved if b not in known)
            if added:
                spark.sql(f"ALTER TABLE {qualified} ADD {added}")
            for b in known:
                spark.sql(f"ALTER TABLE {qualified} PARTITION ({BUCKET} = {b}) SET LOCATION '{quoted(self._path(b))}'")
            listed = ", ".join(f"'{source}.{b}' = '{self.folders[b]}'" for b in moved)
            spark.sql(f"ALTER TABLE {qualified} SET TBLPROPERTIES ({listed})")
