"""End-to-end pipelines that resume from the first incomplete stage after an interruption."""

import operator
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.domain import BRAND, CATEGORY, DEFAULT_SEED, TEST_CUTOFF, ItemKind
from adfunnel.kernels.draws import with_replacement
from adfunnel.operators.als import FitSettings
from adfunnel.operators.candidates import Recall, candidate_store, members
from adfunnel.operators.click_model import ClickModel
from adfunnel.operators.factors import FactorModel
from adfunnel.operators.feature_store import STORES, FeatureStore, update_stores
from adfunnel.operators.ranking import Recommender, answer_rows
from adfunnel.operators.ratings import count_actions, ratings_from_counts
from adfunnel.plans.behavior import count_table
from adfunnel.plans.click_models import click_model_table, ctr_model_train
from adfunnel.plans.factor_models import fit_and_save, model_path
from adfunnel.plans.recall import top_items_store, recommend_top_items
from adfunnel.plans.serving import normalize_requests, write_outcomes
from adfunnel.session import run_concurrently
from adfunnel.sources import files
from adfunnel.sources.keyed import KeyedTable
from adfunnel.sources.output import Output
from adfunnel.sources.tables import validate_table_schemas, find_table, read_table
from adfunnel.sources.versioned import Packed

RECALL_INPUTS = ("behavior_log", "ad_feature")
ALL_INPUTS = (*RECALL_INPUTS, "raw_sample", "user_profile", "ad_requests")


class Run:
    """Validates a run's input schemas and checkpoints completed stages in its output folder.

    The checkpoint is valid only while settings and input files are unchanged; otherwise the run
    restarts. Stages must be idempotent, since a run can fail between a stage and its checkpoint.
    """

    def __init__(
        self, output: Output, data_dir: str, inputs: Sequence[str], **settings
    ):
        self.spark = output.spark
        self.output = output
        self.data_dir = data_dir
        validate_table_schemas(self.spark, data_dir, *inputs)
        paths = [find_table(self.spark, data_dir, name).path for name in inputs]
        self.identity = settings | {
            path: files.fingerprint(self.spark, path) for path in paths
        }
        progress = output.last_report("progress")
        self.finished = (
            progress["finished"] if progress.get("run") == self.identity else []
        )
        self._recording = threading.Lock()

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def stages(self, *stage_fns: Callable[[], object]) -> None:
        """Run stages in order, skipping those whose function name is already checkpointed."""
        for stage_fn in stage_fns:
            if stage_fn.__name__ not in self.finished:
                stage_fn()
                with self._recording:
                    self.finished.append(stage_fn.__name__)
                    self.output.report(
                        "progress", run=self.identity, finished=self.finished
                    )

    def side_by_side(self, *branches: Callable[[], object]) -> None:
        """Run independent branches concurrently. If one fails, the others still finish."""
        run_concurrently(self.spark, operator.call, branches)


def _run_recall(run: Run, kind: ItemKind, seed: int) -> DataFrame:
    """Build the candidate store from the behavior log and return its rows with their source items.

    This run's samples overwrite the store. Previous contents remain as an earlier version.
    """
    output = run.output
    action_counts = count_table(output, kind)
    samples_table = output.table(f"{kind.name}_draws")
    path = model_path(output, kind)

    def count_behavior() -> None:
        action_counts.replace(
            count_actions(run.read("behavior_log"), ["user_id", kind.id_column])
        )

    def fit_factor_model() -> None:
        fit_and_save(
            ratings_from_counts(action_counts.read(), kind),
            FitSettings(seed=seed),
            path,
            overwrite=True,
        )

    def store_top_lists() -> None:
        top_items_store(output, kind).upsert(
            recommend_top_items(FactorModel.load(run.spark, path), kind)
        )

    def draw_candidates() -> None:
        recall = Recall(FactorModel.load(run.spark, path), run.read("ad_feature"), kind)
        samples_table.replace(
            Packed(recall.draw(with_replacement, seed).filter("n_free > 0"))
        )

    def store_candidates() -> None:
        candidate_store(output).replace(members(samples_table.read()))

    run.stages(count_behavior, fit_factor_model)
    run.side_by_side(
        lambda: run.stages(draw_candidates, store_candidates),
        lambda: run.stages(store_top_lists),
    )
    item_id = F.col("item_id").alias(kind.id_column)
    rank = F.col("rank").alias(kind.rank_column)
    adgroup_id = F.explode("adgroup_ids").alias("adgroup_id")
    return samples_table.read().select("user_id", adgroup_id, item_id, rank, "score")


def offline_recall_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run category recall: counts, ratings, factor model, top-N lists and stored candidates."""
    run = Run(
        Output(spark, out_dir), data_dir, RECALL_INPUTS, kind=CATEGORY.name, seed=seed
    )
    return _run_recall(run, CATEGORY, seed)


def offline_brand_recall_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run brand recall: counts, ratings, factor model, top-N lists and stored candidates."""
    run = Run(
        Output(spark, out_dir), data_dir, RECALL_INPUTS, kind=BRAND.name, seed=seed
    )
    return _run_recall(run, BRAND, seed)


def load_recommender(output: Output) -> Recommender:
    """Load a recommender from the stores and click model written by ``recommend_end_to_end``."""
    ads, profiles = (store.decode(store.table(output).read()) for store in STORES)
    model = ClickModel.newest(click_model_table(output).read())
    return Recommender(candidate_store(output).read(), ads, profiles, model)


def recommend_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    cutoff: int = TEST_CUTOFF,
) -> DataFrame:
    """Run the full pipeline from raw logs to ranked ads for each request.

    Recall, click model training and feature store updates are independent and run concurrently.
    """
    output = Output(spark, out_dir)
    run = Run(output, data_dir, ALL_INPUTS, seed=seed, cutoff=cutoff)

    def fit_click_model() -> None:
        ctr_model_train(spark, data_dir, output.folder, cutoff=cutoff, overwrite=True)

    def rebuild_store(store: FeatureStore, table: KeyedTable) -> None:
        table.replace(store.documents(run.read(store.source)))

    def store_features() -> None:
        update_stores(output, rebuild_store)

    def answer_requests() -> None:
        requests = normalize_requests(spark, data_dir)
        write_outcomes(load_recommender(output).answer(requests), output)

    run.side_by_side(
        lambda: _run_recall(run, CATEGORY, seed),
        lambda: run.stages(fit_click_model),
        lambda: run.stages(store_features),
    )
    run.stages(answer_requests)
    return answer_rows(output.table("outcomes").read())


JOBS = (offline_recall_run, offline_brand_recall_run, recommend_end_to_end)
