"""Builders for test tables and files. Every ticker, ISIN and amount in the tests is synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closewatch.schemas import TABLE_SCHEMAS, Schema

FIRST_DAY = date(2024, 1, 1)
SAMPLE_RUN_DATE = date(2024, 11, 5)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (5, 6, 10, 12)
    },
}


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def make_arrow_table(schema: Schema, rows: Sequence[tuple]) -> pa.Table:
    columns = {}
    for index, (name, sql_type) in enumerate(schema.items()):
        values = [row[index] for row in rows]
        if sql_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(columns)


def make_df(
    spark: SparkSession, table: str | Schema, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from `rows`, given a table name or an explicit schema."""
    schema = TABLE_SCHEMAS[table] if isinstance(table, str) else table
    return spark.createDataFrame(make_arrow_table(schema, rows))


def store(root: str | Path, **tables: Sequence[tuple]) -> None:
    """Write rows to the named Parquet tables in a warehouse directory."""
    for name, rows in tables.items():
        table_dir = Path(root, f"{name}.parquet")
        table_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), table_dir / "initial.parquet"
        )


def make_price_rows(
    asset_id: int, closes: Iterable[object], first: int = 0
) -> list[tuple]:
    """Build price rows for consecutive days, with all OHLC prices set to the close."""
    return [(day(first + i), c, c, c, c, 100, asset_id) for i, c in enumerate(closes)]


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as a sorted list of tuples, or of scalars for a single column."""
    selected_df = df.selectExpr(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_parts(directory: Path | str) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def read_csv_parts(directory: Path | str) -> list[str]:
    """Return the header shared by all CSV part files, then their data lines in filename order."""
    parts = [
        part.read_text().splitlines() for part in sorted(Path(directory).glob("part-*"))
    ]
    (header,) = {lines[0] for lines in parts}
    return [header, *(line for lines in parts for line in lines[1:])]


def write_vendor_delivery(
    landing_dir: Path, ticker: str, delivery_id: int, closes: dict[int, object]
) -> None:
    """Write a vendor CSV file with one bar per `day offset: close` entry."""
    write_lines(
        landing_dir
        / f"yahoo_ticker={ticker}"
        / f"delivery_id={delivery_id}"
        / "bars.csv",
        "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits",
        *(
            f"{day(n)} 00:00:00+01:00,1,2,0.5,{close},100,0.0,0.0"
            for n, close in closes.items()
        ),
    )


def make_fill_line(
    isin: str = "XX0000000001",
    trade_date: str = "05-01-2024",
    trade_time: str = "09:05",
    quantity: str = "10",
    price: str = "100.005",
    fee: str = "-2.00",
) -> str:
    """Build one CSV line of a broker export."""
    return (
        f'{trade_date},{trade_time},"Alpha, ""A"" Inc.",{isin},EX,VN,{quantity},{price},EUR,'
        f"-1000.05,EUR,-1000.05,EUR,,{fee},EUR,-1002.05,EUR,order-1"
    )


def write_broker_export(path: Path, *lines: str) -> None:
    """Write a broker export. As in real exports, the header has some blank column names."""
    header = "Date,Time,Product,ISIN,Market,Venue,Quantity,Price,,Local,,Value,,Rate,Fee,,Total,,Id"
    write_lines(path, header, *lines)
