"""The daily digest: a subject, and a body with four sections of buy, sell and trend entries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closewatch.functions import formatting
from closewatch.functions.formatting import EMPTY_SECTION, SECTIONS
from closewatch.functions.signals import TRADE_ZONES, TRENDS
from closewatch.operators.ordering import collect_ordered_sql, number_rows, chunk_index
from closewatch.operators.screens import with_signals
from closewatch.settings import DEFAULT_THRESHOLDS, DEFAULT_WINDOWS, Thresholds, Windows

# Keeps a line of the longest tickers within the 998-character line limit for email.
TICKERS_PER_LINE = 18


def _join_entries(section: str, entries_sql: str, default_sql: str) -> Column:
    joined = f"array_join({entries_sql}, '{formatting.entry_separator(section)}')"
    return F.expr(f"if(size({entries_sql}) = 0, {default_sql}, {joined}) AS {section}")


def _render_chunk(section: str, order_by: Sequence[str]) -> Column:
    """Return an aggregate that renders one chunk of a section, skipping rows without a ticker."""
    signal_column, entry_column = (
        ("trend", "yahoo_ticker") if section in TRENDS else ("zone", "zone_entry")
    )
    predicate = f"{signal_column} = '{section}' AND yahoo_ticker IS NOT NULL"
    return _join_entries(
        section, collect_ordered_sql(entry_column, order_by, predicate), "NULL"
    )


def _render_section(section: str) -> Column:
    """Return an aggregate that concatenates the rendered chunks of a section."""
    chunks_sql = collect_ordered_sql(section, ["piece"], f"{section} IS NOT NULL")
    return _join_entries(section, chunks_sql, f"'{EMPTY_SECTION}'")


@dataclass(frozen=True)
class Digest:
    """Renders indicator rows for one run date. The undervalued zone has no section."""

    run_date: date
    windows: Windows = DEFAULT_WINDOWS
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    def label(self, df: DataFrame) -> DataFrame:
        """Add `zone`, `trend` and, where the zone has a section, the formatted `zone_entry`."""
        entry = F.when(F.expr(f"zone IN {TRADE_ZONES}"), formatting.zone_entry())
        return with_signals(df, self.windows, self.thresholds).withColumn(
            "zone_entry", entry
        )

    def messages(
        self, labelled: DataFrame, key: str, order_by: Sequence[str]
    ) -> DataFrame:
        """Render the subject, four sections and body per `key`, with entries sorted by `order_by`.

        A long message is sorted and rendered across many tasks, but the final text is a single row
        and must fit in one task. For a single message of unlimited length, see `lines`.
        """
        headings = formatting.section_headings(self.windows, self.thresholds)
        paragraphs = (F.concat(F.lit(f"{headings[name]}\n"), name) for name in SECTIONS)
        body = F.concat_ws("\n\n", formatting.opening_line(self.run_date), *paragraphs)
        subject = formatting.subject(self.run_date)
        return (
            labelled.groupBy(key, chunk_index(order_by[0]))
            .agg(*(_render_chunk(name, order_by) for name in SECTIONS))
            .groupBy(key)
            .agg(*map(_render_section, SECTIONS))
            .select(key, subject.alias("subject"), *SECTIONS, body.alias("body"))
        )

    def numbered_entries(self, snapshot: DataFrame) -> DataFrame:
        """Return a snapshot's entries, numbered from 1 within each section in watchlist order."""
        unpivot_sql = (
            "stack(2, zone, zone_entry, trend, yahoo_ticker) AS (section, entry)"
        )
        entries = self.label(snapshot).selectExpr(
            "pos", "asset_id", "bar_date", unpivot_sql
        )
        section_entries = entries.filter(f"section IN {SECTIONS}")
        numbered = number_rows(
            section_entries, ["section"], ["pos", "asset_id"], "entry_no"
        )
        return numbered.selectExpr(
            "section", "entry_no", "asset_id", "bar_date", "entry"
        )

    def lines(self, entries: DataFrame) -> DataFrame:
        """Render `numbered_entries` as a message of `text` lines, ordered by `part` and `line_no`.

        The first line is the subject header, and each section starts with a blank line and its
        heading. No task has to hold a whole section.
        """
        per_line = f"if(section IN {TRENDS}, {TICKERS_PER_LINE}, 1)"
        entry_lines = entries.groupBy(
            F.expr(f"array_position(array{SECTIONS}, section) AS part"),
            F.expr(f"(entry_no - 1) DIV {per_line} + 2 AS line_no"),
        ).agg(F.expr("listagg(entry, ', ') WITHIN GROUP (ORDER BY entry_no) AS text"))

        headings = formatting.section_headings(self.windows, self.thresholds)
        subject = formatting.subject(self.run_date)
        opening = formatting.opening_line(self.run_date)
        headers = [F.array(F.concat(F.lit("Subject: "), subject), F.lit(""), opening)]
        for section in SECTIONS:
            placeholder = F.expr(
                f"if(count_if(section = '{section}') = 0, '{EMPTY_SECTION}', NULL)"
            )
            headers.append(F.array(F.lit(""), F.lit(headings[section]), placeholder))
        header_lines = (
            entries.agg(F.array(*headers).alias("heads"))
            .selectExpr("posexplode(heads) AS (part, head)")
            .selectExpr("part", "posexplode(head) AS (line_no, text)")
            .filter("text IS NOT NULL")
        )
        return entry_lines.unionByName(header_lines).orderBy("part", "line_no")
