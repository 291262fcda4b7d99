"""Generate ten small tables of edge cases. All data, including the corrupted text, is synthetic."""

import json
import math
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tests.builders import store

TICKERS = (
    *(
        "AAA",
        "BBB.QA",
        "CCC.QA",
        "DDD.Z",
        "E.F.QA",
        "aaa",
        " AAA",
        "AAA\N{NO-BREAK SPACE}",
        "END.",
    ),
    *(
        "",
        "NULL",
        "NaN",
        "None",
        "A,B",
        'Q"T',
        "L\nB",
        "A/B=%",
        "..",
        "É😀.Z",
        "X" * 50,
        "Y" * 300,
    ),
)
ISINS = (
    *(f"XX{number:010d}" for number in range(8)),
    *("xx0000000001", "XX000000001 ", "😀" * 12, 'I,"N', "", "NULL"),
)
VALID_NUMBERS = (
    "10.005",
    "10.0049999999999999",
    "1e1",
    "+10.01",
    "-1.005",
    ".5",
    "7.",
    "0",
    "1E-9",
)
INVALID_NUMBERS = ("1,204.50", " 1", "1\n", "Infinity", "1e999", "99999999.995")
INVALID_NUMBERS += ("1d", "0x1", "\N{ARABIC-INDIC DIGIT ONE}", "nan")
VALID_INTEGERS = ("12.0", "1.2e1", "+5", "-0.0", "007", "2147483647")
INVALID_INTEGERS = ("1.5", "9223372036854775808", "1e-3", "12 ", "-", "2147483648.5")
INVALID_DATES = (
    "2024-02-30",
    "2024-1-05",
    "04/11/2024",
    " 2024-11-01",
    "0000-01-01",
    "2024-11",
)
MISSING_VALUES = (None, "", "NaN", "NULL")
RSI_LEVELS = (
    30,
    40,
    70,
    70.004,
    29.995,
    72.25,
    28.15,
    0,
    100,
    -0.04,
    12.345,
    None,
    math.nan,
)

RECENT_DATES = [date(2024, 11, 7) - timedelta(days=days_ago) for days_ago in range(130)]
BOUNDARY_DATES = [
    date(year, 11, d) for year in (2014, 2019, 2022, 2023) for d in (5, 6)
]
BOUNDARY_DATES += [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 5, 5),
    date(1969, 12, 28),
]


class _EdgeCaseGenerator(Random):
    def mostly(self, default: object, edge_cases: Sequence, rate: float) -> object:
        return self.choice(edge_cases) if self.random() < rate else default

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def number(self, invalid_rate: float) -> str | None:
        valid_value = self.mostly(f"{self.uniform(9, 11):.3f}", VALID_NUMBERS, 0.3)
        return self.mostly(
            valid_value, (*INVALID_NUMBERS, *MISSING_VALUES), invalid_rate
        )

    def whole(self, invalid_rate: float) -> str | None:
        return self.mostly(
            self.choice(VALID_INTEGERS),
            (*INVALID_INTEGERS, *MISSING_VALUES),
            invalid_rate,
        )

    def price_history(self) -> list[tuple]:
        rows = []
        for asset_id in (None, *range(-2, 28)):
            cents, steps = 1000, self.choice(
                [(0,), (1,), (-30,), (-7, 3, 0), range(-40, 41)]
            )
            for bar_date in sorted(
                self.sample(
                    RECENT_DATES + BOUNDARY_DATES, self.choice([1, 7, 11, 60, 140])
                )
            ):
                cents += self.choice(steps)
                for _ in range(self.mostly(1, [2, 3], 0.05)):
                    prices = (
                        self.mostly(
                            Decimal(cents + offset) / 100,
                            [None, 0, "99999999.99"],
                            0.02,
                        )
                        for offset in (0, 1, 20, -20)
                    )
                    volume = self.mostly(100, [None, -1, 2**62], 0.1)
                    rows.append(
                        (self.mostly(bar_date, [None], 0.02), *prices, volume, asset_id)
                    )
        return self.with_repeats(rows)

    def indicator_history(self) -> list[tuple]:
        column_choices = (
            [None, *RECENT_DATES[:30]],
            [None, 1, 2, 3],
            [None, 2, 2, 2],
            [None, 30, 40, 70, "70.01", "29.99", 5, 95, 35, "999.99"],
            [None, *range(-2, 32)],
        )
        return self.with_repeats(
            [tuple(map(self.choice, column_choices)) for _ in range(700)]
        )

    def trade_history(self) -> list[tuple]:
        column_choices = (
            RECENT_DATES[::5],
            ["09:05:00", "09:05:00", "9:05", "23:59:59"],
            [12, 5, -7, -12, 0, 2**31 - 1, -(2**31)],
            ["10.01", "10.00", "9.90", "-1.01", "99999999.99"],
            ["10.01", "0.50", "-9999999999.99"],
            [None, 1, 0],
            range(-2, 32),
        )
        return self.with_repeats(
            [tuple(map(self.choice, column_choices)) for _ in range(700)]
        )

    def raw_bars(self) -> list[tuple]:
        rows = []
        for delivery_id in range(-5, 150):
            fetched_at = datetime(2024, 11, 3, tzinfo=UTC) + timedelta(
                minutes=37 * delivery_id
            )
            ticker = self.choice([*TICKERS, "UNKNOWN", "bbb.qa "])
            for bar_date in self.choices(
                RECENT_DATES[:8] + RECENT_DATES[90:97], k=self.randint(1, 4)
            ):
                time_suffix = self.choice(
                    ["", " 00:00:00+09:00", "T23:30:00-08:00", "?"]
                )
                bar_time = self.mostly(
                    f"{bar_date}{time_suffix}", (*INVALID_DATES, *MISSING_VALUES), 0.1
                )
                fields = (
                    *(self.number(0.04) for _ in range(4)),
                    self.whole(0.1),
                    None,
                    "x",
                )
                row_ticker = self.mostly(ticker, TICKERS, 0.05)
                rows.append((delivery_id, fetched_at, row_ticker, bar_time, *fields))
        return self.with_repeats(rows)

    def staged_prices(self) -> list[tuple]:
        rows = [
            (
                self.randint(-3, 200),
                self.mostly(
                    str(self.choice(RECENT_DATES[:12])),
                    (*INVALID_DATES, *MISSING_VALUES),
                    0.05,
                ),
                *(self.number(0.03) for _ in range(4)),
                self.whole(0.05),
                self.choice([*TICKERS, None, "UNKNOWN"]),
            )
            for _ in range(600)
        ]
        return self.with_repeats(
            rows + [(*row[:2], None, *row[3:]) for row in rows[:15]]
        )

    def snapshot_files(self) -> list[tuple]:
        overflow_values = [math.inf, -math.inf, 999.995, 1e12]
        return [
            (
                self.randint(-3, 120),
                3 * line - 100,
                self.choice([None, *RECENT_DATES[:4]]),
                self.choice([None, math.nan, 1.005, 2.675, 2.0]),
                self.mostly(2.0, [None, math.nan, *overflow_values], 0.05),
                self.mostly(self.choice(RSI_LEVELS), overflow_values, 0.04),
                self.choice([*TICKERS, None, "ddd.z"]),
            )
            for line in range(400)
        ]

    def broker_exports(self) -> list[tuple]:
        rows = []
        for line in range(700):
            invalid_dates = (
                "31-02-2024",
                "2024-11-07",
                "7-11-24",
                "007-11-2024",
                *MISSING_VALUES,
            )
            invalid_times = (
                "24:00",
                "9:5",
                "09:60",
                "09:05:60",
                "09:05 ",
                *MISSING_VALUES,
            )
            fill = (
                self.mostly(
                    self.choice(["07-11-2024", "7-11-2024", "2-11-2024"]),
                    invalid_dates,
                    0.03,
                ),
                self.mostly(
                    self.choice(["9:05", "09:05", "9:05:00", "0:00"]),
                    invalid_times,
                    0.03,
                ),
                self.choice(
                    [None, "", "Ä", "Z", "\N{FULLWIDTH TILDE}", "😀", 'a,"b"\r\nc']
                ),
                self.mostly(
                    self.choice([*ISINS, "UNKNOWN", "OTHER"]), [None, "X" * 13], 0.03
                ),
                *("EX", "VN"),
                self.mostly(
                    self.choice(["12", "12.0", "5"]),
                    (*INVALID_INTEGERS, *MISSING_VALUES),
                    0.03,
                ),
                self.mostly("10.005", [self.number(0.1)], 0.4),
                *("EUR", "", None),
                self.mostly(".5", [self.number(0.1)], 0.2),
                *("EUR", "\\"),
                self.mostly(
                    self.choice(["-1", "1.004", None, "-1"]),
                    ["-9999.995", "x", ""],
                    0.05,
                ),
                *("EUR", "0", "EUR", "order"),
            )
            rows.append((self.randint(-3, 150), 2 * line - 50, *fill))
        return rows

    def watchlist_files(self) -> list[tuple]:
        watchlists = [
            self.choices([*TICKERS, None, "UNKNOWN"], k=size)
            for size in range(0, 40, 2)
        ]
        bodies = [
            json.dumps({"tickers": tickers}, indent=self.choice([None, 2]))
            for tickers in watchlists
        ]
        bodies += [
            '{"old": {"tickers": ["BBB.QA"]}, "tickers": [12, true, 1.5, {"a":1}, ["AAA"], "AAA"]}',
            *(
                None,
                "",
                "null",
                "[]",
                '[{"tickers": ["AAA"]}]',
                '{"tickers": ["AAA"]',
                "{}",
            ),
            *(
                '{"Tickers": ["AAA"]}',
                '{"tickers": "AAA"}',
                '{"tickers": null}',
                '{"tickers": {}}',
            ),
            *(
                "{'tickers': ['AAA']}",
                '{"tickers": ["AAA"]} x',
                '{"tickers": []}, {"tickers": []}',
            ),
        ]
        return list(enumerate(bodies))


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    generator = _EdgeCaseGenerator(seed)
    tickers = [*TICKERS, *generator.choices([*TICKERS, None, None, None], k=10)]
    watchlist_tickers = [
        *generator.choices(TICKERS, k=45),
        None,
        "UNKNOWN",
        "NEVER DELIVERED",
    ]
    store(
        data_dir,
        assets=[
            (i - 1, ticker, generator.choice([*ISINS, None]))
            for i, ticker in enumerate(tickers)
        ],
        watchlist=[(50 - 3 * i, ticker) for i, ticker in enumerate(watchlist_tickers)],
        watchlist_files=generator.watchlist_files(),
        raw_bars=generator.raw_bars(),
        staged_prices=generator.staged_prices(),
        snapshot_files=generator.snapshot_files(),
        broker_exports=generator.broker_exports(),
        price_history=generator.price_history(),
        indicator_history=generator.indicator_history(),
        trade_history=generator.trade_history(),
    )
