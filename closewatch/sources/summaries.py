"""Incremental summary tables that let jobs avoid rereading processed files."""

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from closewatch.sources import folders
from closewatch.sources.warehouse import Warehouse, read_parquet


class IncrementalSummary:
    """Persisted summary of a growing set of files, tracked with `list_file_fingerprints`.

    Each version stores its rows and a manifest of source files, and is published atomically. After
    a failure, a file is therefore either fully summarized or still new. The summary is rebuilt if
    a source file was deleted or modified (e.g. by a repair), or if it was computed for a date
    after `as_of`.

    Attributes:
        rows: the existing summary, or None if there is no reusable version.
        new_files: the files not yet included in `rows`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        files: Mapping[str, str],
        as_of: date = date.min,
    ) -> None:
        self._spark = warehouse.spark
        self._folder = f"{warehouse.folder('state')}/{name}"
        self._coverage = {"as_of": as_of.isoformat(), "files": dict(files)}
        self.rows: DataFrame | None = None
        self.new_files = sorted(files)

        versions = folders.children(self._spark, self._folder)
        self._number = int(versions[-1].removeprefix("version-")) if versions else 0
        if versions:
            latest_dir = f"{self._folder}/{versions[-1]}"
            manifest = json.loads(
                folders.read_bytes(self._spark, f"{latest_dir}/coverage.json")
            )
            if (
                manifest["as_of"] <= self._coverage["as_of"]
                and manifest["files"].items() <= files.items()
            ):
                self.rows = read_parquet(
                    self._spark, manifest["schema"], f"{latest_dir}/rows"
                )
                self.new_files = sorted(set(files) - set(manifest["files"]))

    def together_with(self, new_df: DataFrame) -> DataFrame:
        """Union rows from the new files with the matching columns of the existing summary."""
        return (
            new_df
            if self.rows is None
            else new_df.unionByName(self.rows.select(*new_df.columns))
        )

    def advance(self, df: DataFrame) -> DataFrame:
        """Publish `df` as a new summary version covering all files and return the stored rows."""
        schema = dict(df.dtypes)
        version_dir = f"{self._folder}/version-{self._number + 1:010d}"

        def write_version(temp_dir: str) -> None:
            df.write.parquet(f"{temp_dir}/rows")
            manifest_bytes = json.dumps({**self._coverage, "schema": schema}).encode()
            folders.write_bytes(
                self._spark, f"{temp_dir}/coverage.json", manifest_bytes
            )

        folders.publish_atomically(self._spark, version_dir, write_version)
        return read_parquet(self._spark, schema, f"{version_dir}/rows")
