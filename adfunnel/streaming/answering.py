"""Streaming jobs that serve recommendation requests.

Candidate rankings are precomputed, so each batch needs only one lookup per request.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adfunnel.operators import ranking
from adfunnel.operators.click_model import ClickModel
from adfunnel.operators.ordering import union_all
from adfunnel.operators.ranking import Recommender
from adfunnel.operators.releases import Releases, apply_candidate_releases
from adfunnel.operators.requests import normalize
from adfunnel.operators.serving_stores import ServingStores
from adfunnel.plans.serving import load_recommender
from adfunnel.session import run_concurrently
from adfunnel.sources.output import Output
from adfunnel.sources.scratch import cached
from adfunnel.sources.tables import read_tables
from adfunnel.streaming.runner import BATCH_BYTES, read_stream, run_stream, start_stream


def _build_request_handler(
    spark: SparkSession, data_dir: str, model_dir: str | None, store_dir: str | None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps normalized requests to their outcomes."""
    if not store_dir:
        return (
            Releases(Output(spark))
            .publish(load_recommender(spark, data_dir, model_dir))
            .answer
        )
    model = ClickModel.in_service(spark, data_dir, model_dir)
    stores = ServingStores(Output(spark, store_dir))
    return lambda requests: stores.fetch(requests).features().answer(requests, model)


def serve_request_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Serve a stream of requests exactly once, using the tables and model loaded at startup.

    If ``store_dir`` is set, each batch reads its candidates and features from those stores instead.
    Responses are appended to ``stream_answers``, and rejections to ``stream_rejections``.
    """
    output = Output(spark, out_dir)
    responses = output.table("stream_answers")
    rejections = output.table("stream_rejections")
    handle_requests = _build_request_handler(spark, data_dir, model_dir, store_dir)

    def serve_batch(requests: DataFrame, batch_id: int) -> None:
        with cached(handle_requests(requests)) as outcomes:
            ad_ids = F.col("ads.adgroup_id").alias("adgroup_ids")
            served = outcomes.filter("reason IS NULL").select(
                "request_id", "user_id", "pid", ad_ids
            )
            responses.append(served, batch_id)
            rejections.append(ranking.rejections(outcomes), batch_id)

    stream = normalize(read_stream(output, data_dir, "ad_requests", batch_bytes))
    run_stream(stream, serve_batch, output, "stream_answers", every)
    return responses.read()


def start_live_serving(
    output: Output,
    data_dir: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start a query that serves each batch from the latest release as of the start of the batch.

    Responses and rejections are committed atomically, so even a batch replayed after a restart
    can't mix two releases.
    """
    releases = Releases(output)
    outcomes = output.table("live_outcomes")

    def serve_batch(requests: DataFrame, batch_id: int) -> None:
        release = releases.current()
        outcomes.append(
            release.answer(requests).select("*", *release.stamps()), batch_id
        )

    stream = normalize(read_stream(output, data_dir, "ad_requests", batch_bytes))
    return start_stream(stream, serve_batch, output, "live_outcomes", every)


def live_outcomes(output: Output) -> DataFrame:
    """Return the release, model, and ads or rejection reason for each processed request."""
    return (
        output.table("live_outcomes")
        .read()
        .select(
            "request_id",
            "user_id",
            "pid",
            "release",
            "model_id",
            F.col("ads.adgroup_id").alias("adgroup_ids"),
            F.col("ads.probability").alias("probabilities"),
            "reason",
        )
    )


def serve_live_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Serve requests while ``publish_release`` hot-swaps the candidates, features and model."""
    output = Output(spark, out_dir)
    start_live_serving(output, data_dir, every, batch_bytes).awaitTermination()
    return live_outcomes(output)


def stream_live_recommend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Serve requests with the candidates, features and model scheduled in the ``releases`` table.

    Each request uses the release active at its event time, however late it arrives: that release's
    model, plus the candidate sets and feature writes as of that release. Timestamp ties go to the
    higher release id, and releases without a saved model are skipped. Requests before the first
    release use the base tables and the latest model, and their ``release`` is null.

    The schedule is reloaded for every batch. Each release's rankings are computed on first use.
    """
    output = Output(spark, out_dir)
    outcomes = output.table("live_outcomes")

    def serve_batch(requests: DataFrame, batch_id: int) -> None:
        releases, models = read_tables(spark, data_dir, "releases", "ctr_models")
        valid_releases = releases.join(models, "model_id", "left_semi")
        schedule = sorted(
            valid_releases.select("time_stamp", "release_id").collect(), reverse=True
        )
        cases = [
            f"if(time_stamp >= {ts}L, {release}L, NULL)" for ts, release in schedule
        ]
        active_id = F.expr(f"coalesce({', '.join([*cases, 'bigint(NULL)'])})")

        def serve_from_release(release_id: int | None) -> DataFrame:
            store = Releases(Output(spark, output.path(f"scheduled/{release_id}")))
            if not store.table.exists():
                store.publish(
                    _scheduled_recommender(spark, data_dir, valid_releases, release_id)
                )
            release = store.current()
            matched = requests.filter(active_id.eqNullSafe(release_id))
            served = release.answer(normalize(matched)).select("*", *release.stamps())
            return served.withColumn("release", F.lit(release_id).cast("long"))

        release_ids = [
            row[0] for row in requests.select(active_id).distinct().collect()
        ] or [None]
        outcomes.append(
            union_all(run_concurrently(spark, serve_from_release, release_ids)),
            batch_id,
        )

    stream = read_stream(output, data_dir, "ad_requests", batch_bytes)
    run_stream(stream, serve_batch, output, "live_outcomes", every)
    return live_outcomes(output)


def _scheduled_recommender(
    spark: SparkSession, data_dir: str, releases: DataFrame, release_id: int | None
) -> Recommender:
    base = load_recommender(spark, data_dir)
    if release_id is None:
        return base
    release = releases.filter(F.col("release_id") == release_id).first()
    release_sets, writes, models = read_tables(
        spark, data_dir, "release_sets", "feature_writes", "ctr_models"
    )
    history = releases.filter(
        f"(time_stamp, release_id) <= ({release.time_stamp}L, {release_id}L)"
    )
    recommender = replace(
        base,
        candidates=apply_candidate_releases(base.candidates, release_sets, history),
        model=ClickModel.newest(models.filter(F.col("model_id") == release.model_id)),
    )
    return recommender.after_writes(
        writes.filter(F.col("time_stamp") <= release.time_stamp)
    )


JOBS = (serve_request_stream, serve_live_requests, stream_live_recommend)
