"""Watchlists kept as JSON files: `{"tickers": ["AAA.QA", "BBB"]}`."""

from pyspark.sql import DataFrame, SparkSession

from closewatch.operators.watchlists import parse_documents


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each `.json` file under `path` as `list_id` (the file path) and `body`."""
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_path AS list_id", "value AS body")


def read_watchlist_document(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON document into the watchlist schema, with `pos` and `yahoo_ticker` per entry.

    Raises `ValueError` if the document is malformed, since a run with no tickers would be
    indistinguishable from a day with no activity.
    """
    valid_df = parse_documents(read_documents(spark, path)).filter("problem IS NULL")
    if valid_df.isEmpty():
        raise ValueError(f"{path} is not a JSON object with a tickers array")
    entries_df = valid_df.selectExpr("posexplode(tickers) AS (pos, yahoo_ticker)")
    return entries_df.selectExpr("bigint(pos) AS pos", "yahoo_ticker")
