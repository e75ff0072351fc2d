"""DuckDB SQL for the daily metrics and snapshot queries."""

from marketlens.layouts import SNAPSHOT
from marketlens.plans.hindsight_sql import RADAR_OUTCOMES
from marketlens.plans.indicators_sql import ALL_INDICATORS, join_on_bar_key
from marketlens.plans.inputs_sql import BARS, LISTINGS
from marketlens.plans.loading_sql import (
    INGEST_EQUITY_BARS,
    INGEST_INDEX_BARS,
    UPSERT_PRICE_HISTORY,
)
from marketlens.plans.market_sql import DAILY_TOP_RADAR
from marketlens.plans.signals_sql import (
    COMPOSITE_SIGNALS,
    RADAR,
    build_radar_inputs_sql,
    build_verdict_sql,
)
from marketlens.plans.strength_sql import RELATIVE_STRENGTH

_SNAPSHOT_COLUMNS = ", ".join(SNAPSHOT.columns)
_IS_LATEST = "QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)"

DAILY_METRICS = join_on_bar_key(
    f"SELECT * EXCLUDE (load_id) FROM ({ALL_INDICATORS})",
    f"SELECT ticker, trade_date, reltosector20d, reltobenchmark20d FROM ({RELATIVE_STRENGTH})",
    COMPOSITE_SIGNALS,
)

UPSERT_DAILY_METRICS = f"""
WITH merged AS MATERIALIZED ({UPSERT_PRICE_HISTORY})
SELECT * FROM (
  WITH prices AS (SELECT *, 0 AS load_id FROM merged) SELECT * FROM ({DAILY_METRICS}))"""

# Covers only the data in the archived reports, not their rendered text.
DAILY_DIGEST = f"""
WITH days AS (
  SELECT trade_date, count(*) FILTER (buy_signal = 'BUY') AS buy_count,
         count(*) FILTER (buy_signal = 'WATCH') AS watch_count,
         count(*) FILTER (buy_signal = 'AVOID') AS avoid_count,
         list(ticker ORDER BY ticker)
           FILTER (buy_signal = 'BUY' AND previous_signal IS DISTINCT FROM 'BUY') AS gained,
         list(ticker ORDER BY ticker)
           FILTER (buy_signal != 'BUY' AND previous_signal = 'BUY') AS lost
  FROM ({RADAR_OUTCOMES}) GROUP BY trade_date
), shortlists AS (
  SELECT trade_date, list(ticker ORDER BY list_rank) AS best FROM ({DAILY_TOP_RADAR}) GROUP BY ALL)
SELECT * EXCLUDE (gained, lost, best), coalesce(best, []) AS shortlist,
       coalesce(gained, []) AS new_buys, coalesce(lost, []) AS lost_buys
FROM days LEFT JOIN shortlists USING (trade_date)"""

TICKER_SNAPSHOT = f"SELECT {_SNAPSHOT_COLUMNS} FROM ({RADAR}) {_IS_LATEST}"

SNAPSHOT_TEMPLATE_EXPORT = f"""
SELECT *, NULL::TEXT AS suggest_action, NULL::TEXT AS data_updated_at, NULL::TEXT AS status
FROM ({TICKER_SNAPSHOT}) LEFT JOIN ({LISTINGS}) USING (ticker)"""

_SCENARIO_INDICATORS = f"""
SELECT * REPLACE (
  CASE WHEN scenario = 'no_symbol' THEN reltosector20d END AS reltosector20d,
  CASE WHEN scenario = 'no_sector_map' THEN reltobenchmark20d END AS reltobenchmark20d)
FROM (SELECT *, unnest(['no_benchmarks', 'no_symbol', 'no_sector_map']) AS scenario
      FROM (SELECT * FROM ({build_radar_inputs_sql(BARS)}) {_IS_LATEST}))"""

SNAPSHOT_OPTIONAL_INPUTS = f"""
SELECT scenario, ticker, reltosector20d, reltobenchmark20d, radar_pass, tech_confirm, radar_score,
       buy_signal
FROM ({build_verdict_sql(_SCENARIO_INDICATORS)})"""

_WIDE_INDEX_CLOSES = f"""
SELECT trade_date, close_price AS bench_close FROM ({INGEST_INDEX_BARS}) WHERE symbol = 'WIDE'"""

DAILY_RUN = f"""
SELECT {_SNAPSHOT_COLUMNS}, trade_date, count(*) OVER (PARTITION BY ticker) AS bar_count
FROM ({build_verdict_sql(build_radar_inputs_sql(INGEST_EQUITY_BARS, _WIDE_INDEX_CLOSES))}) {_IS_LATEST}"""
