"""Releases: candidate sets, features and a click model that are published atomically."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.click_model import ClickModel
from adfunnel.operators.contenders import longest_answers
from adfunnel.operators.ranking import Recommender, outcomes
from adfunnel.operators.skew import lookup_join
from adfunnel.sizes import is_broadcastable
from adfunnel.sources.keyed import KeyedTable
from adfunnel.sources.output import Output
from adfunnel.sources.scratch import materialize
from adfunnel.sources.versioned import Packed


@dataclass(frozen=True)
class Release:
    """An immutable snapshot of everything needed for serving, unaffected by later releases."""

    number: int
    model: ClickModel
    table: KeyedTable

    @property
    def shortlists(self) -> DataFrame:
        return self.table.read(self.number)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return outcomes for normalized requests, using only the requesting users' shortlists."""
        # Materialize so the user count is known; otherwise the join shuffles the whole release.
        users = materialize(longest_answers(requests), "asking-users")
        shortlists = self.table.read_keys(users, self.number)
        if is_broadcastable(users):
            top_n = F.slice("shortlist", 1, F.col("wanted"))
            shortlists = (
                lookup_join(shortlists, users, "user_id")
                .withColumn("shortlist", top_n)
                .drop("wanted")
            )
        return outcomes(requests, shortlists, self.model)

    def stamps(self) -> list[Column]:
        """Return lineage columns identifying the release and model that produced a response."""
        lineage = {"release": self.number, "model_id": self.model.model_id}
        return [
            F.lit(value).cast("long").alias(name) for name, value in lineage.items()
        ]


class Releases:
    """Publishes and loads the releases in an output folder.

    A release is one version of one table: every user's profile and ranked candidates, committed
    together with the model that ranked them. There is no second table that could be out of sync.
    """

    def __init__(self, output: Output):
        self.table = output.keyed("releases", "user_id")

    def publish(self, recommender: Recommender) -> Release:
        """Rank candidates for all users and atomically switch to the result once it is complete."""
        shortlists = Packed(recommender.shortlists(), n_buckets=recommender.tasks.count)
        self.table.replace(shortlists, info=recommender.model.to_record())
        return self.current()

    def current(self) -> Release:
        manifest = self.table.manifest()
        if not manifest.version:
            raise FileNotFoundError(
                f"no release has been published to {self.table.path}"
            )
        return Release(
            manifest.version, ClickModel.from_record(manifest.info), self.table
        )


def apply_candidate_releases(
    candidate_sets: DataFrame, release_sets: DataFrame, releases: DataFrame
) -> DataFrame:
    """Replace each user's candidate set with the one from the latest release that includes them.

    A ``release_sets`` row with a null ad still includes its user, so a release can clear a set.
    """
    release_rows = lookup_join(
        release_sets, releases.select("release_id", "time_stamp"), "release_id"
    )
    latest_id = F.max(F.struct("time_stamp", "release_id"))["release_id"].alias(
        "release_id"
    )
    latest_by_user = materialize(
        release_rows.groupBy("user_id").agg(latest_id), "replaced-sets"
    )
    updates = lookup_join(
        release_sets.dropna(), latest_by_user, ["user_id", "release_id"], "left_semi"
    )
    unchanged = lookup_join(
        candidate_sets, latest_by_user.select("user_id"), "user_id", "left_anti"
    )
    return unchanged.unionByName(updates.drop("release_id"))
