"""Streaming jobs on the behaviour log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import ACTIONS, CATEGORY, DAY
from adfunnel.functions.numbers import format_id_list, all_not_null, period_index
from adfunnel.operators.ordering import collect_top_n
from adfunnel.operators.ratings import count_actions, unpivot_item_kinds, with_rating
from adfunnel.operators.skew import lookup_join, prune_lookup_table
from adfunnel.session import run_concurrently
from adfunnel.sources.keyed import KeyedTable
from adfunnel.sources.output import Output
from adfunnel.sources.scratch import cached, materialize
from adfunnel.sources.tables import read_table
from adfunnel.streaming.runner import (
    BATCH_BYTES,
    computed_once,
    read_stream,
    run_stream,
    single_write,
)

# Maximum time between a click and a purchase attributed to it.
ATTRIBUTION_WINDOW = DAY
# Events are bucketed into periods of that length, so matches are in the same or adjacent periods.
ATTRIBUTION_JOIN_KEYS = ["period", "user_id", "cate_id"]


def stream_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert action counts and ratings per user and category or brand as actions arrive."""
    output = Output(spark, out_dir)
    table = output.keyed("live_ratings", "kind", "user_id", "item_id")
    log = read_stream(output, data_dir, "behavior_log", batch_bytes).filter(
        all_not_null("user_id")
    )
    ratings = with_rating(
        count_actions(unpivot_item_kinds(log, "user_id", "btag"), table.keys)
    )
    upsert = single_write(table.upsert)
    run_stream(ratings, upsert, output, "live_ratings", every, "update")
    return table.read()


def _top_categories(ratings: DataFrame) -> DataFrame:
    order = [F.desc("rating"), "cate_id"]
    fields = ["cate_id", "rating"]
    top_n = collect_top_n(
        ratings, ["user_id"], order, CATEGORY.list_length, fields, "best"
    )
    return top_n.withColumn("cate_ids", format_id_list(F.col("best.cate_id")))


def _merge_top_categories(lists: DataFrame) -> DataFrame:
    exploded = lists.repartition("user_id").select("user_id", F.inline("best"))
    max_ratings = exploded.groupBy("user_id", "cate_id").agg(
        F.max("rating").alias("rating")
    )
    return _top_categories(max_ratings)


def stream_top_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each user's five top-rated advertised categories between model runs.

    The state store holds the full counts. Ratings never decrease, so the new top five can be
    computed from the stored list and the updated ratings without rereading the other ratings.
    """
    output = Output(spark, out_dir)
    table = output.keyed("live_top_categories", "user_id")
    ads = read_table(spark, data_dir, "ad_feature")
    ad_categories = materialize(ads.select("cate_id").distinct(), "advertised")
    log = read_stream(output, data_dir, "behavior_log", batch_bytes)
    actions = log.filter(
        all_not_null("user_id", "cate_id") & F.col("btag").isin(*ACTIONS)
    )
    ratings = with_rating(count_actions(actions, ["user_id", "cate_id"])).drop(*ACTIONS)

    @computed_once
    def merge_batch(updates: DataFrame, batch: int) -> None:
        candidates = _top_categories(
            lookup_join(updates, ad_categories, "cate_id", "left_semi")
        )
        table.merge(candidates, _merge_top_categories, batch)

    run_stream(ratings, merge_batch, output, "live_top_categories", every, "update")
    return table.read().select("user_id", "cate_ids")


def stream_click_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join ad clicks to the user's purchases in the ad's category within one day after the click.

    Events in either log may arrive arbitrarily late. Clicks and purchases are deduplicated and
    stored by day, and each batch is joined only with stored events from the same and adjacent
    days. This is a regular batch join, so a skewed user's rows are spread across many tasks.
    """
    output = Output(spark, out_dir)
    table = output.table("click_purchases")
    clicks = output.keyed("clicks", *ATTRIBUTION_JOIN_KEYS, "adgroup_id", "click_time")
    purchases = output.keyed("purchases", *ATTRIBUTION_JOIN_KEYS, "buy_time")
    ads = (
        read_table(spark, data_dir, "ad_feature")
        .select("adgroup_id", "cate_id")
        .dropna()
    )

    def read_events(
        table_name: str, condition: str, item_col: str, time_col: str
    ) -> DataFrame:
        events = read_stream(output, data_dir, table_name, batch_bytes).filter(
            condition
        )
        period = period_index(F.col("time_stamp"), ATTRIBUTION_WINDOW).alias("period")
        valid_events = events.filter(all_not_null("user_id", item_col, "time_stamp"))
        return valid_events.select(
            period, "user_id", item_col, F.col("time_stamp").alias(time_col)
        )

    def attribute_purchases(batch_df: DataFrame, batch: int) -> None:
        with cached(
            batch_df.distinct().withColumn("batch", F.lit(batch).cast("long"))
        ) as events:
            click_df = events.filter(all_not_null("click_time")).drop("cate_id")
            incoming = {
                clicks: lookup_join(
                    click_df,
                    prune_lookup_table(click_df, ads, "adgroup_id"),
                    "adgroup_id",
                ),
                purchases: events.filter(all_not_null("buy_time")),
            }
            new_clicks, new_purchases = run_concurrently(
                spark,
                lambda store: _store_new_events(store, incoming[store], batch),
                incoming,
            )
        # To avoid duplicates, pairs with both events in this batch match from the click side only.
        pairs = _join_stored_events(new_clicks, purchases, 1, batch).unionByName(
            _join_stored_events(new_purchases, clicks, -1, batch - 1)
        )
        in_window = F.try_subtract("buy_time", "click_time").between(
            0, ATTRIBUTION_WINDOW
        )
        table.append(pairs.filter(in_window), batch)

    stream = read_events(
        "raw_sample", "clk = 1", "adgroup_id", "click_time"
    ).unionByName(
        read_events("behavior_log", "btag = 'buy'", "cate_id", "buy_time"),
        allowMissingColumns=True,
    )
    run_stream(stream, attribute_purchases, output, "click_purchases", every)
    return table.read()


def _store_new_events(store: KeyedTable, events: DataFrame, batch: int) -> DataFrame:
    """Insert and return previously unseen events. A replayed batch returns the same events."""
    store.insert_absent(events.select(*store.keys, "batch"), batch)
    return materialize(
        store.read_keys(events).filter(F.col("batch") == batch), "events"
    )


def _join_stored_events(
    events: DataFrame, store: KeyedTable, offset: int, last_batch: int
) -> DataFrame:
    """Join events to stored events in the same period or in ``period + offset``."""
    periods = F.explode(F.array("period", F.col("period") + offset))
    exploded = events.drop("batch").withColumn("period", periods)
    stored = store.read_keys(exploded.select(ATTRIBUTION_JOIN_KEYS)).filter(
        F.col("batch") <= last_batch
    )
    pairs = lookup_join(stored, exploded, ATTRIBUTION_JOIN_KEYS)
    return pairs.select("user_id", "adgroup_id", "click_time", "buy_time", "cate_id")


JOBS = (stream_ratings, stream_top_categories, stream_click_purchases)
