"""Domain constants for the recommender: actions, placements, features and limits."""

from dataclasses import dataclass

# Rating weight per action, in tenths: view 0.2, favourite 0.4, cart 0.6, purchase 1.0.
# Integer weights keep sums and comparisons of ratings exact.
ACTION_WEIGHT_TENTHS = {"pv": 2, "fav": 4, "cart": 6, "buy": 10}
ACTIONS = tuple(ACTION_WEIGHT_TENTHS)
# Cap on how many times the same action on the same item is counted.
MAX_ACTION_COUNT = 20

# Timestamps are epoch seconds. The logs end at LOG_END, and the last day is held out for testing.
HOUR = 3600
DAY = 24 * HOUR
LOG_END = 1494691186
TEST_CUTOFF = LOG_END - DAY

# Maximum candidate ads per user, and the number of categories or brands they are recalled from.
CANDIDATE_QUOTA = 500
RECALL_DEPTH = 10

# Default and maximum number of ads per response.
DEFAULT_ADS = 10
MAX_ADS = 500

DEFAULT_SEED = 42

# The placements that can be served, in menu order.
PLACEMENTS = ("430548_1007", "430549_1007")

PROFILE_FIELDS = (
    "cms_segid",
    "cms_group_id",
    "final_gender_code",
    "age_level",
    "pvalue_level",
    "shopping_level",
    "occupation",
    "new_user_class_level",
)
# These two fields are often missing, so they are one-hot encoded with "unknown" as a category.
CATEGORICAL_PROFILE_FIELDS = ("pvalue_level", "new_user_class_level")
NUMERIC_PROFILE_FIELDS = tuple(
    name for name in PROFILE_FIELDS if name not in CATEGORICAL_PROFILE_FIELDS
)

# Sentinel for a missing feature value.
MISSING = -1

# One-hot label order expected by the weights in the ctr_models table.
SERVING_LABELS = {
    "pid": PLACEMENTS,
    "pvalue_level": ("-1", "2", "1", "3"),
    "new_user_class_level": ("-1", "2", "3", "4", "1"),
}


@dataclass(frozen=True)
class ItemKind:
    """A dimension used to group ads for recall, with its table and column names."""

    name: str
    list_length: int

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def rank_column(self) -> str:
        return f"{self.name}_rank"

    @property
    def vector_column(self) -> str:
        return f"{self.name}_vec"

    @property
    def factor_table(self) -> str:
        return f"{self.name}_factors"


CATEGORY = ItemKind("cate", list_length=5)
BRAND = ItemKind("brand", list_length=3)
ITEM_KINDS = (CATEGORY, BRAND)
