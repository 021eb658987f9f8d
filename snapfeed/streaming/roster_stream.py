"""Greeting lines produced continuously as roster responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapfeed.functions.messages import DEFAULT_GREETING
from snapfeed.operators.roster import default_people, explode_members, with_fallback, with_message
from snapfeed.session import run_folder
from snapfeed.sinks.merged import MergedTable
from snapfeed.sources.envelopes import parse_envelopes
from snapfeed.sources.landing import ROSTER_FEED, is_success, read_table, requests_of
from snapfeed.streaming.common import deduplicated, read_landing_stream, run_until_caught_up

CHOSEN_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def roster_stream_fanout(
    spark: SparkSession, root: str, greeting: str = DEFAULT_GREETING, files_per_batch: int | None = None, folder: str | None = None
) -> DataFrame:
    """Lines of each request's highest 2xx attempt so far, or the fallback roster.

    The stream keeps, per request, the highest 2xx attempt seen (a higher one
    replaces the earlier rows); requests without a usable envelope get the
    fallback roster.
    """
    folder = folder or run_folder(spark, "stream-roster")
    chosen = MergedTable(spark, f"{folder}/chosen", CHOSEN_SCHEMA, ["attempt"], key="request_id")
    stream = deduplicated(read_landing_stream(spark, root, "roster_payloads", files_per_batch=files_per_batch))
    stream = stream.filter(is_success())

    def handle(batch: DataFrame, batch_id: int) -> None:
        chosen.merge(batch.select("request_id", "attempt", "body"), batch_id)

    run_until_caught_up(stream, f"{folder}/checkpoint", handle)
    reqs = requests_of(read_table(spark, root, "feed_requests"), ROSTER_FEED).select("request_id")
    envelopes = parse_envelopes(chosen.read(), ["request_id"])
    people, number = default_people(read_table(spark, root, "roster_defaults"))
    rosters = with_fallback(reqs.join(envelopes, "request_id", "left"), people, number)
    lines = with_message(explode_members(rosters, ["request_id"]), greeting)
    return lines.select("request_id", "member_index", "craft", "name", "message")
