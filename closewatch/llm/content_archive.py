"""A content-addressed archive of WARC records with deduplicated payloads and verbatim headers.

`payloads` is keyed and bucketed by SHA-256 digest. `headers` stores each record's exact header
bytes and payload digest. Records are rebuilt with a join that shuffles only the headers, and every
payload is verified against its digest on read.
"""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closewatch.llm import warc
from closewatch.llm.frames import shuffle_cleanup, named
from closewatch.operators.joins import salted_join

_HOT_PAYLOAD_THRESHOLD = 1000
_MAX_HOT_PAYLOADS = 1000


def _unique_table_name() -> str:
    return f"archive_payloads_{uuid.uuid4().hex}"


class ContentArchive:
    """An archive stored in a directory. The manifest is written last and marks it as complete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        manifest = spark.read.schema("buckets int").json(f"{path}/manifest").first()
        self.headers = spark.read.parquet(f"{path}/headers")
        # Spark reads bucketing metadata only from the catalog. Dropping the table keeps the files.
        table_name = _unique_table_name()
        spark.sql(
            f"CREATE TABLE {table_name} (digest string, payload binary) USING parquet"
            f" CLUSTERED BY (digest) INTO {manifest.buckets} BUCKETS LOCATION {{location}}",
            location=f"{path}/payloads",
        )
        self.payloads = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")

    @classmethod
    def _store(
        cls, headers: DataFrame, payloads: DataFrame, path: str
    ) -> "ContentArchive":
        spark = headers.sparkSession
        table_name = _unique_table_name()
        # Match the shuffle partition count so deduplication and bucketing share one shuffle.
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        hashed_df = payloads.select(F.sha2("payload", 256).alias("digest"), "payload")
        with shuffle_cleanup(spark):
            headers.write.parquet(f"{path}/headers", compression="zstd")
            hashed_df.dropDuplicates(["digest"]).write.bucketBy(
                n_buckets, "digest"
            ).saveAsTable(
                table_name, "parquet", path=f"{path}/payloads", compression="zstd"
            )
        spark.sql(f"DROP TABLE {table_name}")
        spark.sql(f"SELECT {n_buckets} AS buckets").write.json(f"{path}/manifest")
        return cls(spark, path)

    @classmethod
    def of_records(cls, records: DataFrame, path: str) -> "ContentArchive":
        """Write `records` (`header`, `payload`) to a new archive, treating null payloads as empty.

        Extra columns, such as the source file and position, are preserved unless named `digest`.
        """
        records = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
        digest = F.when(F.length("payload") > 0, F.sha2("payload", 256))
        headers = records.withColumn("digest", digest).drop("payload")
        return cls._store(headers, records.filter(F.length("payload") > 0), path)

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        path: str,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
    ) -> "ContentArchive":
        """Archive one record per row of `pages` (`page_id`, `url`, `html`); see `warc.page_headers`.

        Null `html` becomes an empty payload, null `url` becomes `about:blank`, and null ids stay null.
        """
        headers = warc.page_headers(pages, captured_at, min_revisit_bytes)
        return cls._store(
            headers, pages.select(warc.page_payload().alias("payload")), path
        )

    def records(self) -> DataFrame:
        """The stored records, byte for byte. A payload that is lost or altered fails the job."""
        keyed_headers = self.headers.filter("digest IS NOT NULL")
        # Each bucket is read by one task, so hot keys use a separate salted join to avoid skew.
        ref_counts = (
            keyed_headers.groupBy("digest")
            .count()
            .filter(F.col("count") >= _HOT_PAYLOAD_THRESHOLD)
        )
        hot_keys = [
            row.digest
            for row in ref_counts.orderBy(F.desc("count")).take(_MAX_HOT_PAYLOADS)
        ]
        is_hot = F.col("digest").isin(hot_keys)
        joined_df = keyed_headers.filter(~is_hot).join(self.payloads, "digest", "left")
        if hot_keys:
            hot_headers = keyed_headers.filter(is_hot)
            hot_payloads = self.payloads.filter(is_hot)
            joined_df = joined_df.unionByName(
                salted_join(hot_headers, hot_payloads, ["digest"], "left")
            )

        error_message = F.concat(
            F.lit("the archive has lost or altered payload "), "digest"
        )
        digest_matches = F.sha2("payload", 256) == F.col("digest")
        verified = F.when(digest_matches, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        columns = [named(name) for name in self.headers.columns if name != "digest"]
        header_only_df = self.headers.filter("digest IS NULL").select(
            *columns, F.lit(b"").alias("payload")
        )
        return joined_df.select(*columns, verified.alias("payload")).union(
            header_only_df
        )
