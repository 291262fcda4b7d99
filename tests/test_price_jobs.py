"""Test the price jobs using files in their source formats. The malformed lines are synthetic."""

import logging
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from closewatch.schemas import STAGED_FIELDS
from closewatch.sources import folders
from closewatch.sources.exports import write_staged_prices
from closewatch.sources.feeds import StagedFeed
from tests.builders import (
    day,
    make_df,
    read_csv_parts,
    values,
    write_lines,
)

ASSETS = [(1, "AAA", None), (2, "BBB.QA", None), (3, "BBB.QA", None)]
STAGING_CSV_HEADER = (
    "bar_date,close_price,open_price,high_price,low_price,volume,yahoo_ticker"
)


def write_staging_csv(path: Path, *bars: tuple) -> None:
    lines = (
        f"{bar_date},{close},1,2,0.5,100,{ticker}" for ticker, bar_date, close in bars
    )
    write_lines(path, "any,header", *lines)


def test_staging_partitions_by_ticker_and_overwrites_only_affected_partitions(
    spark, tmp_path
):
    def make_bars_df(tickers, close):
        rows = [("2024-01-01", close, "1", "1", "1", "1", ticker) for ticker in tickers]
        return make_df(spark, STAGED_FIELDS, rows)

    def get_part_mtimes() -> set[tuple[Path, int]]:
        return {
            (part, part.stat().st_mtime_ns) for part in tmp_path.glob("ticker=*/part-*")
        }

    tickers = [f"T{n}" for n in range(500)] + ["t1", "", "../up", "a\nb", "Z" * 400]
    write_staged_prices(make_bars_df(tickers, "old"), str(tmp_path))
    initial_mtimes = get_part_mtimes()
    write_staged_prices(make_bars_df(["T1", "NEW"], "new"), str(tmp_path))

    assert len({part.parent for part, _ in initial_mtimes}) == len(tickers)
    assert {part.parent.name for part, _ in initial_mtimes ^ get_part_mtimes()} == {
        "ticker=T1",
        "ticker=NEW",
    }
    expected = dict.fromkeys(tickers, "old") | {"T1": "new", "NEW": "new"}
    staged_df = StagedFeed(str(tmp_path)).read(spark)
    assert values(staged_df, "batch_id", "close_price") == sorted(expected.items())


def test_staging_distributes_duplicate_bars_across_tasks(spark, tmp_path):
    duplicates_df = spark.range(4000, numPartitions=4).selectExpr(
        *(f"'A' AS {name}" for name in STAGED_FIELDS)
    )
    write_staged_prices(duplicates_df, str(tmp_path))
    assert len(list(tmp_path.glob("ticker=A/part-*"))) > 1
    assert len(read_csv_parts(tmp_path / "ticker=A")) == 4001


def test_staging_writes_and_overwrites_small_files_without_per_partition_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "csv")
    staging_dir = tmp_path / "staged 100%"
    for close in ("1.5", "2.5"):
        rows = [
            (str(day(n)), close, "1", "1", "1", "1", t) for n in (1, 0) for t in "AB"
        ]
        write_staged_prices(
            make_df(spark, STAGED_FIELDS, rows), f"file://{staging_dir}"
        )

        assert sorted(entry.name for entry in staging_dir.iterdir()) == [
            "ticker=A",
            "ticker=B",
        ]
        expected_lines = [f"{day(n)},{close},1,1,1,1,B" for n in (0, 1)]
        assert read_csv_parts(staging_dir / "ticker=B") == [
            STAGING_CSV_HEADER,
            *expected_lines,
        ]


def test_staged_files_are_identical_on_local_and_remote_storage(
    spark, tmp_path, monkeypatch
):
    texts = [
        None,
        "",
        " A ",
        "NULL",
        'a"b',
        "a,b",
        "a\nb",
        "a\r",
        "a\\",
        "#a",
        "é\U0001f4c8",
        "A.Q",
    ]
    dates = [str(day(0)), "#", "", None]
    rows = [(bar_date, text, *"1111", text) for text in texts for bar_date in dates]

    def stage_and_read(staging_dir: Path) -> dict[str, bytes]:
        write_staged_prices(
            make_df(spark, STAGED_FIELDS, rows), str(staging_dir), core_share=0.01
        )
        return {part.parent.name: part.read_bytes() for part in staging_dir.glob("*/*")}

    local_output = stage_and_read(tmp_path / "disk")
    monkeypatch.setattr(folders, "local_path", lambda *_: None)
    assert local_output == stage_and_read(tmp_path / "other")
    assert len(local_output) == len(texts)


def test_restaging_removes_stale_part_files_when_partition_size_changes(
    spark, tmp_path
):
    for close, row_count in [("1", 1), ("2", 5000), ("3", 2), ("4", 1)]:
        rows = [(str(day(n)), close, *"1111", "A") for n in range(row_count)]
        rows.append((str(day(0)), close, *"1111", "B"))
        write_staged_prices(make_df(spark, STAGED_FIELDS, rows), str(tmp_path))
        assert values(StagedFeed(str(tmp_path)).read(spark), *STAGED_FIELDS) == sorted(
            rows
        )
