"""Small input tables covering the edge cases that the jobs must handle.

All data, including the malformed lines and documents, is synthetic.
"""

import json
import random

from adfunnel.domain import DAY, LOG_END, PLACEMENTS, PROFILE_FIELDS, TEST_CUTOFF

NAN, INF = float("nan"), float("inf")

# The first id in each list is the hot key, with a third of the rows.
USER_IDS = [7, -3, 0, 2**63 - 1, -(2**63), 5_000_000_000, *range(100, 130)]
AD_IDS = [11, -5, 0, 2**62, *range(1000, 1700)]
CATEGORY_IDS = [4, -1, 0, 2**40, *range(20, 32)]
BRAND_IDS = [9, -2, 2**41, *range(50, 70)]

BOUNDARY_TIMESTAMPS = [
    0,
    -1,
    -3600,
    -3601,
    2**62,
    -(2**62),
    TEST_CUTOFF,
    TEST_CUTOFF + 1,
    TEST_CUTOFF - DAY,
]

DOCUMENTS = [
    '{"price": 12.5}',
    '{"price":1e2, "age_level": 3}',
    '{"price": 1, "price": "x"}',
    '{"price": "x", "price": 2}',
    '{"price": 3, "price": null}',
    '{"price": null, "occupation": null}',
    '{"price": "12"}',
    '{"price": true}',
    '{"price": [4], "cms_segid": {"price": 5}}',
    '{"Price": 6}',
    '{"pr\\u0069ce": 7}',
    ' {"origin": {"price": 8, "price": 9}, "price": -0.25}\n',
    '{"price": 10} trailing',
    '{"price": 11},{"price": 12}',
    '{"price": 13}]',
    '[{"price": 14}]',
    "{'price': 15}",
    '{"price": 016}',
    '{"price": 17',
    '{"_end": 1, "price": 18}',
    '{"_end": "x", "price": 19}',
    json.dumps({"remark": "é雾" * 3000, "price": 20.1}),
    json.dumps(dict.fromkeys(PROFILE_FIELDS, 2)),
    json.dumps(dict.fromkeys(PROFILE_FIELDS, 1) | {"price": 21}),
    "{}",
    "null",
    "22",
    "",
]

FIELDS = [
    *["1", "2", "11", "1001", "+7", "-8", "007", "5000000000", "0" * 30 + "3"] * 3,
    *[
        "",
        "NULL",
        "null",
        " NULL",
        '"NULL"',
        '""',
        '"12"',
        '"1,299"',
        " 5",
        "5 ",
        "5\t",
        "4.5",
    ],
    *[
        ".5",
        "5.",
        "1e3",
        "1E-2",
        "1e39",
        "NaN",
        "Infinity",
        "1f",
        "0x10",
        "１２",
        "1_0",
        "-",
        "pv",
    ],
    *[
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "é雾" * 2000,
        "a\\b",
        "x\ty",
    ],
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)

    def pick(values: list, null_rate: float = 0.04):
        if rng.random() < null_rate:
            return None
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def random_timestamp(days: int):
        if rng.random() < 0.1:
            return pick(BOUNDARY_TIMESTAMPS, 0.3)
        return LOG_END - rng.randrange(days * 8) * DAY // 8

    def random_vector() -> list[float]:
        return [rng.randint(-64, 64) / 64 for _ in range(10)]

    def make_item_factors(ids: list[int]) -> list[tuple]:
        base = random_vector()
        edge_cases = [base, base, [2 * x for x in base], [0.0] * 10, [0.0] * 10]
        return list(
            zip(
                ids,
                [random_vector() for _ in ids[len(edge_cases) :]] + edge_cases,
                strict=True,
            )
        )

    tags = ["pv", "fav", "cart", "buy", "buy", "PV", " pv", "", "ｐｖ"]
    behavior = [
        (
            pick(USER_IDS),
            random_timestamp(22),
            pick(tags),
            pick(CATEGORY_IDS),
            pick(BRAND_IDS),
        )
        for _ in range(3000)
    ]
    pids = [*PLACEMENTS * 8, "518302_2044", "-1", "a=b'\\", f"{PLACEMENTS[0]} ", "雾"]
    impressions = [
        (
            pick(USER_IDS),
            random_timestamp(8),
            pick([*AD_IDS[:60], 999]),
            pick(pids),
            pick([1, 0, 2**31 - 1]),
            pick([0, 0, 0, 0, 1, 1, 1, 2, -1]),
        )
        for _ in range(3000)
    ]
    prices = [9.9, 0.0, 99999.0, NAN, INF, -INF, -1.0, *[n * 7.3 for n in range(1, 40)]]
    profile_values = [
        range(97),
        [3, 5, -1],
        [1, 2],
        range(7),
        [2, 1, 3, 3, -1, 10, None, None],
    ]
    profile_values += [[1, 2, 3], [0, 1], [2, 1, 3, 4, 4, -1, 10, None, None]]
    raw_counts = [
        "",
        "3",
        "10",
        " 8 ",
        "0",
        "007",
        "500",
        "501",
        "9" * 400,
        "-3",
        "+3",
        "5.0",
        "ten",
    ]
    raw_counts += ["5\n", "\t5", "５", "  ", "0" * 30 + "2"]
    writes = [
        (write_id, LOG_END - rng.randrange(40) * DAY // 8, *key, rng.choice(DOCUMENTS))
        for write_id in range(400)
        for key in [(pick([*AD_IDS[:30], 999], 0.45), pick([*USER_IDS, 11], 0.2))]
    ]
    set_sizes = {
        USER_IDS[0]: 650,
        **{user: rng.randrange(40) for user in USER_IDS[1:-2]},
        555: 5,
    }
    return {
        "behavior_log": [
            *behavior,
            *behavior[:1] * 300,
            (None,) * 5,
            (300, 1, "share", 4, 9),
        ],
        "raw_sample": [*impressions, *impressions[:20] * 5, (None,) * 6],
        "ad_feature": [
            (
                ad,
                pick(CATEGORY_IDS[:-2]),
                1,
                pick([1, 2, 3]),
                pick(BRAND_IDS[:-2], 0.2),
                pick(prices),
            )
            for ad in AD_IDS
        ],
        "user_profile": [
            (USER_IDS[0], 5, 3, 1, 2, None, 3, 0, 2),
            *[
                (user, *[pick(list(v), 0.02) for v in profile_values])
                for user in [*USER_IDS[2:], 777]
            ],
            (778, *[None] * 8),
        ],
        "landing_lines": _make_landing_lines(rng),
        "ad_requests": [
            (
                request_id,
                LOG_END - request_id * 300,
                pick(USER_IDS),
                pick(pids, 0.4),
                menu,
                pick(raw_counts),
            )
            for request_id in range(250)
            for menu in [pick(["2", "1", " 2 ", "2\t", "x"], 0.2)]
        ],
        "feature_writes": writes + writes[:60],
        "recall_sets": [
            (USER_IDS[-2], 999),
            *[
                (user, ad)
                for user, size in set_sizes.items()
                for ad in rng.sample([999, *AD_IDS[: max(60, size)]], size)
            ],
        ],
        "user_factors": [
            (USER_IDS[-1], [0.0] * 10, [0.0] * 10),
            (USER_IDS[-2], None, random_vector()),
            (USER_IDS[-3], random_vector(), None),
            *[
                (user, random_vector(), random_vector())
                for user in [*USER_IDS[:-7], 888]
            ],
        ],
        "cate_factors": make_item_factors([99, *CATEGORY_IDS[:5], *CATEGORY_IDS[6:]]),
        "brand_factors": make_item_factors([98, *BRAND_IDS[:5], *BRAND_IDS[6:]]),
        "ctr_models": [
            (3, -1.5, [0.1, -0.2, 0.003, *[rng.gauss(0, 0.05) for _ in range(15)]]),
            (-1, 0.0, [0.0] * 18),
            (2, 40.0, [rng.gauss(0, 30) for _ in range(18)]),
        ],
    }


def _make_landing_lines(rng: random.Random) -> list[tuple]:
    column_counts = {"behavior_log.csv": 5, "raw_sample.csv": 6, "ad_feature.csv": 6}
    column_counts |= {
        "user_profile.csv": 9,
        "AD_FEATURE.csv": 6,
        "007.csv": 2,
        "a b/雾%.csv": 2,
        "x": 1,
    }
    lines = []
    for file_name, n_cols in column_counts.items():
        header = ",".join(
            ["id", "ID", '"a,b"', " c", "d.e", "f", "g", "h", "i"][:n_cols]
        )
        for delivery_id, first_line in enumerate(
            [header, header, None, "a,a", "a,,b", ""], start=1
        ):
            texts = [
                ",".join(
                    rng.choices(FIELDS, k=n_cols + rng.choice([0] * 6 + [-1, 1, 2]))
                )
                for _ in range(40 if delivery_id < 3 else 4)
            ]
            texts += [texts[0], texts[0], header, "", "   ", "\t", "," * (n_cols - 1)]
            numbered = enumerate([first_line, *texts], start=1)
            lines += [
                (delivery_id, file_name, line_no, text)
                for line_no, text in numbered
                if text is not None
            ]
    return lines
