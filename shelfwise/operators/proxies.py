"""Proxy bookkeeping: endpoint harvesting, the fetch-log rollup and proxy status.

Endpoint pieces are split, cleaned and numbered inside each page with array
functions, so parsing needs no shuffle. The rollup first removes repeated attempts
(hashing on the attempt id spreads the hot gateway host over all tasks) and then
aggregates per host with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import BLANKS, INTEGER_LITERAL
from shelfwise.operators.catalog import reset_status
from shelfwise.operators.dimensions import insert_if_absent

# Proxy status flags.
AVAILABLE, IN_USE, BATCH_DONE, NON_JSON, CONNECT_FAILED = 0, 1, 2, 3, 4
# Status a proxy gets from the outcome of its latest fetch.
OUTCOME_FLAGS = {"ok": BATCH_DONE, "malformed": NON_JSON, "fetch_error": CONNECT_FAILED,
                 "no_title": AVAILABLE}
# Pieces of a harvested page are separated by '<br>' or a line break.
PIECE_SEPARATOR = "<br>|\\r\\n|\\n"


def _trim(c):
    return F.regexp_replace(c, f"^{BLANKS}+|{BLANKS}+$", "")


def extract_endpoints(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per well-formed ``host:port`` piece: page_id, pos, host, port.

    A piece needs a colon, a non-empty host and a 32-bit integer port (the text
    between the first and second colon); other pieces are skipped and the rest of
    the page still counts. ``pos`` numbers the kept pieces of a page from 1. Columns
    named in ``keep`` are carried along from the page.
    """
    pieces = F.split(F.col("body"), PIECE_SEPARATOR, -1)
    parsed = F.transform(
        F.filter(pieces, lambda p: p.contains(":")),
        lambda p: F.struct(_trim(F.substring_index(p, ":", 1)).alias("host"),
                           _trim(F.element_at(F.split(p, ":", -1), 2)).alias("port_text")))
    kept = F.filter(parsed, lambda e: (e["host"] != "") & e["port_text"].rlike(INTEGER_LITERAL)
                    & e["port_text"].try_cast("int").isNotNull())
    return (pages.select("page_id", *keep, F.posexplode(kept).alias("_i", "_e"))
            .select("page_id", (F.col("_i") + 1).cast("int").alias("pos"),
                    F.col("_e.host").alias("host"),
                    F.col("_e.port_text").try_cast("int").alias("port"), *keep))


def harvest_endpoints(pages: DataFrame, proxy: DataFrame) -> DataFrame:
    """The proxy table plus one available row per new host, with its first port seen."""
    entries = extract_endpoints(pages, keep=("fetched_at",))
    first = (entries.groupBy("host")
             .agg(F.min_by(F.col("port"), F.struct("fetched_at", "page_id", "pos")).alias("port")))
    new_rows = first.select(
        "host", F.col("port").cast("int").alias("port"), F.lit(AVAILABLE).alias("flag"),
        F.lit(None).cast("timestamp").alias("time"), F.lit(0).alias("total"),
        F.lit(None).cast("string").alias("error_info"), F.lit(0).alias("err_total"))
    return insert_if_absent(proxy, new_rows, "host", ["port"]).select(*proxy.columns)


def outcome_flag(outcome):
    expr = F.lit(None).cast("int")
    for name, flag in OUTCOME_FLAGS.items():
        expr = F.when(outcome == name, F.lit(flag)).otherwise(expr)
    return expr


def fetch_log_stats(log: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per host: attempts, failures, latest status, latest error, latest success time.

    Copies of an attempt are removed first unless the caller already did.
    """
    attempts = log if deduplicated else log.dropDuplicates(["attempt_id"])
    latest = F.struct("ts", "attempt_id")
    failed = F.col("outcome") != "ok"
    return attempts.groupBy("host").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(failed).alias("err_total"),
        outcome_flag(F.max_by(F.col("outcome"), latest)).alias("flag"),
        F.max_by(F.col("detail"), F.when(failed, latest)).alias("error_info"),
        F.max(F.when(~failed, F.col("ts"))).alias("time"))


def refresh_counters(proxy: DataFrame, stats: DataFrame) -> DataFrame:
    """Add each host's rollup to its counters; hosts only in the log are not inserted."""
    s = stats.select("host", *[F.col(c).alias(f"_s_{c}") for c in
                               ("total", "err_total", "flag", "error_info", "time")])
    j = proxy.join(s, "host", "left")
    seen = F.col("_s_total").isNotNull()
    out = {
        "total": F.when(seen, F.coalesce(F.col("total"), F.lit(0)) + F.col("_s_total"))
        .otherwise(F.col("total")).cast("int"),
        "err_total": F.when(seen, F.coalesce(F.col("err_total"), F.lit(0)) + F.col("_s_err_total"))
        .otherwise(F.col("err_total")).cast("int"),
        "flag": F.when(seen, F.col("_s_flag")).otherwise(F.col("flag")).cast("int"),
        "error_info": F.when(seen & (F.col("_s_err_total") > 0), F.col("_s_error_info"))
        .otherwise(F.col("error_info")),
        "time": F.when(seen & F.col("_s_time").isNotNull(), F.col("_s_time"))
        .otherwise(F.col("time")),
    }
    return j.select(*[out[c].alias(c) if c in out else F.col(c) for c in proxy.columns])


def lowest_error_hosts(proxy: DataFrame, n: int = 1) -> DataFrame:
    """The n available proxies with the fewest failures (nulls last, then by host)."""
    top = (proxy.where(F.col("flag") == AVAILABLE)
           .orderBy(F.col("err_total").asc_nulls_last(), F.col("host")).limit(n))
    # At most n rows reach this window.
    w = Window.orderBy(F.col("err_total").asc_nulls_last(), F.col("host"))
    return top.select(F.row_number().over(w).alias("rank"), "host", "port", "err_total")


def mark_in_use(proxy: DataFrame, chosen: DataFrame) -> DataFrame:
    """The proxy table with the chosen hosts set to in use."""
    hit = chosen.select("host").distinct().withColumn("_hit", F.lit(True))
    j = proxy.join(hit, "host", "left")
    return j.select(*[F.when(F.col("_hit"), F.lit(IN_USE)).otherwise(F.col("flag"))
                      .cast("int").alias("flag") if c == "flag" else F.col(c)
                      for c in proxy.columns])


def reset_proxy_flags(proxy: DataFrame) -> DataFrame:
    """Every proxy not in use back to available; a null flag stays null."""
    return reset_status(proxy, all_but=IN_USE, to=AVAILABLE)
