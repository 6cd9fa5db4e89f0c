"""Test tables covering every edge case the library handles.

All people, texts and malformed lines are synthetic. The data is skewed: one user, one business and one text
each account for about a third of the posts.
"""

import json
import random

DATES = [
    *(
        f"{year}-{month:02d}-{day}"
        for year in (2015, 2016)
        for month in (1, 2, 5, 12)
        for day in ("01", "28")
    ),
    "2016-02-29",
    "2016-02",
    "2016-05-01 23:59:59",
    "2016-05-31T23:30:00-08:00",
    "2016-05-01 \nanything",
    "2016-05-01T",
    *(
        "2015-02-29",
        "2016-13",
        "0000-01-01",
        "2016-5-1",
        "2016",
        "2016-05 10:00",
        " 2016-05-01",
        "2016-05-01\n",
    ),
    *("2016-05-01x", "２０１６-05-01", "soon", "", None),
]
TEXTS = [
    "Great food!",
    "great  food",
    "Won't go.\r\nBad\u00a0food\u2028really\x1cbad\x85now",
    "zero\u200bwidth café—ok ’quoted’ ÉCLAIR 寿司 🍕🍕",
    "the cat's cats cat glass glasss bus ''tis it's's a's 42 4x4 __ _x null NULL",
    "ha ha ha ha ha",
    "?!...",
    " \t ",
    "",
    None,
]
WORDS = [
    *(f"dish{i}" for i in range(300)),
    "taco",
    "tacos",
    "fries",
    "the",
    "and",
    "ha",
]
PHRASES = [
    "ice cream",
    "cream soda",
    "ice cream soda float",
    "New York style pizzas",
    "chef's table",
]
NAMES = [
    *(
        "Mary",
        "MARY john",
        " J.Robert ",
        "Casey",
        "Jane Smith",
        "Émile",
        "Null",
        "Robert",
        "jane",
        "John",
    ),
    *("Mary-Jane", "Mary,", "R2", "...", "", None, "x" * 500, "😀😀😀 Jane"),
]
STATES = ["AZ", "NV", "CA", "ON", "EDH", "BW", "OSL", "NY", "az", "AZ ", "", None]
NAME_LINES = {
    "a.txt": [
        "Mary,F,70",
        "Mary,M,1",
        "Robert,M,60",
        "Casey,F,5",
        "Casey,M,8",
        "Jane,F,9",
        "name,gender,total",
        "",
    ],
    "b.txt": [
        "CASEY,F,3",
        "John,M,40",
        "John,M,40",
        "Smith,M,2",
        "émile,M,007",
        "Null,F,4",
        '"Al",M,1',
        " Bo,F,1",
    ],
    "bad.txt": [
        "Ann,f,1",
        "Ann,F,-1",
        "Ann,F,1234567890",
        "Ann,F,1,2",
        "Ann,F",
        ",F,3",
        "Ann,F,1 ",
        "Ann,F,1\r",
    ],
    "c.csv": ["Mary,M,999", "Zed,M,1"],
    "d.txt.bak": ["Mary,M,999"],
    "e.TXT": ["Mary,M,999"],
}
MALFORMED_LINES = [
    *(
        "",
        " \t",
        "\r",
        "null",
        "[]",
        "7",
        '"text"',
        "{",
        "{}",
        '{"user_id": "u1"',
        '{"user_id": "u1"} x',
    ),
    *(
        '{"user_id": "u1"}{"user_id": "u2"}',
        '{"user_id": "u1"},{}',
        '{"user_id": "u1"}]',
        "{'user_id': 'u1'}",
    ),
    *(
        '{"user_id": "u1",}',
        '{"user_id": 7}',
        '{"user_id": ["u1"]}',
        '{"USER_ID": "u1"}',
        '{"extra": NaN}',
    ),
    '{"review_id": "9001", "business_id": true}',
    '{"review_id": 9002.0, "business_id": null, "user_id": null}',
    '{"review_id": 9223372036854775808}',
    '{"review_id": 9003, "stars": 4.5}',
    '{"review_id": 9004, "stars": "4"}',
    '{"review_id": 9005, "stars": 1e30}',
    ' {"review_id": 9006, "stars": 4.0, "t\\u0065xt": "caf\\u00e9 \\"x\\"", "name": 3, "mixed": 1.5, "": null} ',
    '{"review_id": 9007, "stars": 5e0, "mixed": 2, "nested": {"a": [1]}, "list": [1, "x"], "flag": false}',
]


def build_tables():
    rng = random.Random(1)
    users = [(f"u{i}", NAMES[i % len(NAMES)], rng.choice(DATES)) for i in range(60)]
    businesses = [(f"b{i}", STATES[i % len(STATES)]) for i in range(26)]

    def sample_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def make_post():
        text = " ".join(
            rng.choice(PHRASES if rng.random() < 0.1 else WORDS)
            for _ in range(rng.randint(1, 30))
        )
        return (
            sample_skewed(
                "u0", [*(user[0] for user in users[:50]), "stranger", "", None]
            ),
            sample_skewed(
                "b0", [*(business[0] for business in businesses[:24]), "nowhere", None]
            ),
            rng.choice(DATES),
            sample_skewed(TEXTS[0], [text, text, text, rng.choice(TEXTS)]),
        )

    def make_review(review_id):
        user_id, business_id, date, text = make_post()
        return (
            review_id,
            user_id,
            business_id,
            date,
            rng.choice([1, 2, 3, 4, 5, 5, 5, 4, 0, 6, None]),
            text,
        )

    def make_user_update(user_index):
        return f"u{user_index}", rng.choice(NAMES), "2016-01"

    reviews = [make_review(review_id) for review_id in rng.sample(range(-5, 2000), 600)]
    reviews += [
        (3000 + i, "u0", "b0", DATES[0], 3, text) for i, text in enumerate(TEXTS)
    ]
    reviews.append(
        (2**62, "u0", "b0", DATES[0], 5, " ".join(rng.choices(WORDS, k=2500)))
    )
    tips = [make_post() for _ in range(300)]

    deliveries = {
        "review": (
            "review_id user_id business_id date stars text",
            [*reviews[:10], *map(make_review, range(-5, 150))],
        ),
        "tip": (
            "user_id business_id date text",
            [*tips[:3], *(make_post() for _ in range(20))],
        ),
        "user": (
            "user_id name member_since",
            [users[5], *map(make_user_update, range(44, 64))],
        ),
        "business": (
            "business_id state",
            [
                ("b1", "ON"),
                ("b3", "AZ"),
                ("nowhere", "NV"),
                ("b2", "CA"),
                ("b12", None),
            ],
        ),
    }
    lines = [
        (kind, line) for kind in [*deliveries, "photo"] for line in MALFORMED_LINES
    ]
    for kind, (fields, records) in deliveries.items():
        lines += [
            (kind, json.dumps(dict(zip(fields.split(), record)))) for record in records
        ]
    lines += [
        ("review", json.dumps({"review_id": review_id, "text": "edited twice"}))
        for review_id in range(20)
    ]
    rng.shuffle(lines)

    return {
        "reviews": reviews + rng.choices(reviews, k=40),
        "tips": tips + rng.choices(tips, k=20) + [(None, None, None, None)] * 2,
        "users": users,
        "businesses": businesses,
        "country_states": list(
            zip(STATES, ["USA", "USA", "USA", "CAN", "UK", "DEU", "NOR"])
        ),
        "stop_words": [("the",), ("AND",), ("won't",)],
        "dump_lines": _with_line_ids(lines),
        "name_lines": _with_line_ids(
            [(file, line) for file, lines in NAME_LINES.items() for line in lines]
        ),
        "vector_lines": _with_line_ids([(line,) for line in _vector_lines(rng)]),
    }


def _with_line_ids(rows):
    return [(3 * i, *row) for i, row in enumerate(rows)]


def _vector_lines(rng):
    def random_vector(size=100):
        return [f"{rng.gauss(0, 0.5):.4f}" for _ in range(size)]

    words = [
        *WORDS[:150],
        "ice",
        "cream",
        "great",
        "food",
        "Food",
        "null",
        '"',
        "#",
        "寿司",
        "ha",
        "food",
    ]
    return [
        "6000 100",
        "",
        *(" ".join([word, *random_vector()]) for word in words),
        "  soda\t" + "\u00a0 ".join(random_vector(96)) + " +1e-2 .5 5. -3 ",
        "taco" + " 0.0" * 100,
        *(
            " ".join(["great", invalid_value, *random_vector(99)])
            for invalid_value in ("NaN", "Infinity", "1e39", "1f", "0x1p3", "1,5", "-")
        ),
        *(" ".join(["cream", *random_vector(size)]) for size in (99, 101)),
    ]
