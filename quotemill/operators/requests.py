"""Serve a batch of price history requests with a salted join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct, year

from quotemill.settings import STUDY_END, STUDY_START
from quotemill.workspace import get_parallelism

_OVERLAP_CONDITION = "first_date < end_date AND last_date >= start_date"


def serve_requests(requests: DataFrame, closes: DataFrame) -> DataFrame:
    """Return one row per request and close within the request's half-open date range.

    Symbols are entered manually, so they are trimmed and upper-cased. A null start or end date
    defaults to the start or end of the study period.

    Requests are skewed towards a few symbols, and each expands to many rows. The join key is
    therefore salted by request ID, and each symbol's closes are grouped by year and replicated
    only to the salt buckets (``lane``) that need them.
    """
    num_buckets = get_parallelism(requests.sparkSession)
    salted_requests = requests.selectExpr(
        "request_id",
        "upper(trim(symbol)) AS symbol",
        f"pmod(xxhash64(request_id), {num_buckets}) AS lane",
        f"coalesce(start_date, DATE '{STUDY_START}') AS start_date",
        f"coalesce(end_date, DATE '{STUDY_END}') AS end_date",
    ).filter("start_date < end_date")
    bucket_ranges = salted_requests.groupBy("symbol", "lane").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    )
    closes_by_year = closes.groupBy("symbol", year("trade_date")).agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        collect_list(struct("trade_date", "close_px")).alias("days"),
    )
    salted_closes = (
        closes_by_year.join(bucket_ranges, "symbol")
        .filter(_OVERLAP_CONDITION)
        .drop("start_date", "end_date")
    )
    # Use a fixed partition count because adaptive execution sizes tasks by input, not by output.
    return (
        salted_requests.repartition(num_buckets, "symbol", "lane")
        .join(
            salted_closes.repartition(num_buckets, "symbol", "lane"), ["symbol", "lane"]
        )
        .filter(_OVERLAP_CONDITION)
        .selectExpr("request_id", "symbol", "start_date", "end_date", "inline(days)")
        .filter("trade_date >= start_date AND trade_date < end_date")
        .select("request_id", "symbol", "trade_date", "close_px")
    )
