"""Test every named query that has an exact result against its reference SQL."""

from importlib import import_module

import pytest

from closewatch.plans import prices, signals
from closewatch.plans.catalog import QUERIES
from tests.comparison import assert_matches_sql, connect, get_physical_plan
from tests.concurrency import started_cases

# These queries return estimates, match suggestions or formatted text and are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_feed_coverage",
    "approx_most_traded",
    "approx_rsi_quantiles",
    "asset_clusters",
    "digest_text",
    "momentum_score_model",
    "suggest_isin_matches",
}
QUERIES_WITH_SQL = sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL)

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def get_sql_statement(name: str) -> str:
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper())


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Start the SQL comparisons, disabling auto-broadcast on edge-case data to mimic large tables."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (no_broadcast_session, awkward_dir),
    }

    def check_query(tables: str, name: str) -> None:
        session, data_dir = setups[tables]
        result_df = QUERIES[name](session, data_dir)
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert_matches_sql(result_df, get_sql_statement(name), data_dir)

    with started_cases(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_close_range_lookup_filters_by_ticker(spark, awkward_dir):
    sql = """SELECT yahoo_ticker, asset_id, bar_date, close_price
      FROM price_history JOIN assets USING (asset_id)
      WHERE yahoo_ticker = 'BBB.QA' AND bar_date BETWEEN '2024-07-01' AND '2024-09-30'"""
    result_df = prices.close_range_lookup(spark, awkward_dir, ticker="BBB.QA")
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, sql, awkward_dir)


def test_digest_text_lists_every_signal_in_watchlist_order(spark, sample_dir):
    with connect(sample_dir) as connection:
        assets = connection.sql(
            f"""SELECT yahoo_ticker, rsi, zone, trend FROM ({get_sql_statement("latest_signals")})
                JOIN (SELECT asset_id, pos FROM ({get_sql_statement("indicator_snapshot")}))
                USING (asset_id) ORDER BY pos, asset_id"""
        ).fetchall()
    lines = [row.text for row in signals.digest_text(spark, sample_dir).collect()]
    text = "\n".join(lines)
    assert text.splitlines() == lines
    sections = [part.partition("\n")[2] for part in text.split("\n\n")[2:]]

    for signal, section in zip(
        ("oversold", "overbought", "bullish", "bearish"), sections, strict=True
    ):
        expected = [
            f"- {ticker}: RSI {rsi:.1f}"
            for ticker, rsi, zone, _ in assets
            if zone == signal
        ]
        expected += [ticker for ticker, _, _, trend in assets if trend == signal]
        assert section.replace(", ", "\n").splitlines() == expected
