"""Small synthetic test tables containing nulls, ties, duplicates and malformed values.

Values are sampled from short lists so that duplicate keys and tied timestamps are common.
"""

import csv
import html
import io
import json
from datetime import timedelta
from random import Random

from tests.helpers import may_timestamp, post_json, make_reply_body

IDS = [None, "", "a", "A", "a?x=1", "b", "c", "d", "e", "null", " ", "é"]
TEXTS = [
    None,
    "",
    " \t\xa0\x1f",
    "\u200b",
    "123",
    "null",
    "tie",
    "flood",
    "Flood",
    "flood ",
    'FLOOD in "Port Ash", again\r\n#Flood #flood#relief_1 \\n',
    "flood flood flood joke joke",
    "A storm surge hit New Ash and Ash. #été",
    "storm in Ta'Vé 🌊 #Relief_1",
    "quake \ufffc near sur-elm",
    "joke #flood",
    "x " * 509 + "flood",
    "x " * 510 + "flood #late Ash",
    "storm " + "x " * 600 + "Elm #late",
]
DISASTERS = [
    None,
    "",
    "None",
    " none ",
    "flood",
    " Flood ",
    "flood",
    "storm surge",
    "STORM",
    "flood\t",
    "flood, storm",
]
LOCATIONS = [
    None,
    "",
    "None",
    ", Eastland",
    "Ash",
    "Ash",
    " ash , WESTLAND",
    "Ash, Eastland, Eastland, Westland, Coast",
    "Ash, Ash",
    "Elm",
    "Ta'Vé",
    "Ta'Ve",
    "Sur-Elm,",
    "Eastland",
    "Port Ash",
    "Level 30",
    "%",
]
PLACES = [
    (1, "Eastland", "country", None, -0.2, 179.9, 900),
    (2, "Westland", "country", None, None, None, None),
    (3, "Coast", "province", 2, 10.0, None, 50),
    (4, "Ash", "town", 1, -0.3, -179.9, 70),
    (5, "ASH", "town", 3, 10.1, 20.0, None),
    (6, "Ash", "town", 1, 0.0, -179.6, 70),
    (7, "Elm", "town", 1, 89.9, 0.0, None),
    (8, "Elm", "town", 1, 89.9, 170.0, 0),
    (9, "Ta'Vé", "quarter", 7, 89.8, -60.0, 5),
    (10, "Sur-Elm", "town", None, 0.0, -179.6, 5),
    (11, "Port Ash", "town", 3, 10.5, 20.0, 5),
    (12, "None", "town", 1, 1.0, 1.0, 5),
    (13, "New Ash", "town", 3, 11.0, 20.0, 5),
    (14, "--", "town", 3, 11.0, 20.0, 5),
    *(
        (level, f"Level {level}", "district", level - 1, 10.2, 20.1, 1)
        for level in range(15, 31)
    ),
]
TERMS = [
    ("flood", "flood"),
    ("storm", "storm"),
    ("storm surge", "flood"),
    ("storm-surge", "storm"),
    ("quake", "quake"),
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"7",
    b"null",
    b'{"id": "a',
    b"\x00\xfe",
    b'[{"text": "flood"}]',
    b'{"Text": "x"}',
]
MALFORMED_BODIES = [
    None,
    "",
    "<p>",
    '{"response":null}',
    '{"response":3}',
    '{"response":"{}"} x',
    '[{"response":"{}"}]',
]
NONCONFORMING_ANSWERS = [
    "",
    "null",
    "[]",
    '{"location": "Ash",}',
    '```json\n{"disaster": "flood"}```',
    '{"location": [1, "a"]}',
]

WRAPPER_CLASSES = "xw1 xw2 xw3"
BLOCK_CLASSES = " ".join(f"xt{i}" for i in range(1, 8))
LINK_CLASSES = " ".join(f"xk{i}" for i in range(1, 32))


def post_markup(post_id, text, inner_html=""):
    link = (
        ""
        if post_id is None
        else f'<a class="{LINK_CLASSES}" href="/@someone/post/{post_id}">1h</a>'
    )
    text_html = f"<span><span>{html.escape(text or '')}</span></span>"
    return f'<div class="{WRAPPER_CLASSES}">{link}<div class="{BLOCK_CLASSES}">{text_html}</div>{inner_html}</div>'


def make_model_tables():
    rng = Random(0)
    weights = dict.fromkeys(["[CLS]", "[SEP]", "[UNK]"], (0, 0))
    weights |= {
        "flood": (2, 0.25),
        "storm": (0.75, 7),
        "quake": (6, 1),
        "tie": (0.5, 0.75),
        "joke": (-1.25, -8),
    }

    def generate_weights(count):
        return [rng.randint(-64, 64) / 64 for _ in range(count)]

    shapes = {"base": (16, 16), "down": (8, 16), "up": (16, 8), "head": (2, 16)}
    return {
        "model_vocab": [
            (token, *pair, generate_weights(16)) for token, pair in weights.items()
        ],
        "model_layers": [
            (name, rows, columns, generate_weights(rows * columns))
            for name, (rows, columns) in shapes.items()
        ],
    }


def make_edge_case_tables(seed):
    rng = Random(seed)
    choice = rng.choice

    def make_timestamp():
        return may_timestamp(choice([1, 2, 3, 9, 10, 20])) + choice(
            [timedelta(0), timedelta(microseconds=-1), timedelta(hours=6)]
        )

    def make_message():
        return (
            choice(MALFORMED_MESSAGES)
            if rng.random() < 0.1
            else post_json(choice([*IDS, 7]), choice(TEXTS))
        )

    def make_extractor_body():
        nonconforming_body = json.dumps({"response": choice(NONCONFORMING_ANSWERS)})
        valid_bodies = [
            make_reply_body(choice(LOCATIONS), choice(DISASTERS)),
            make_reply_body("Ash", "flood"),
        ]
        return choice([choice(MALFORMED_BODIES), nonconforming_body, *valid_bodies])

    def make_labels():
        return (
            choice([None, 0, 1, 1, 2]),
            choice([None, "flood", "storm", "unknown"]),
            choice([None, "", " ash", "Ta'Vé"]),
        )

    def make_page_html():
        quoted_post = choice(["", post_markup(choice(IDS), choice(TEXTS))])
        return choice(
            [
                None,
                "".join(
                    post_markup(choice(IDS), choice(TEXTS), quoted_post)
                    for _ in range(choice([0, 1, 1, 9]))
                ),
            ]
        )

    def make_csv_content():
        buffer = io.StringIO()
        header = choice(
            [
                ["id", "text"],
                ["id", "text"],
                ["text", "id"],
                ["id", "text", "lang"],
                ["ID", "text"],
                [],
            ]
        )
        records = [
            [choice(IDS), choice(TEXTS), "en"][: choice([0, 1, 2, 2, 2, 2, 3])]
            for _ in range(choice([0, 1, 5]))
        ]
        csv.writer(buffer, lineterminator=choice(["\r\n", "\n"])).writerows(
            [header, *records]
        )
        return buffer.getvalue()[: choice([None, None, None, 0, -1, -9])]

    feeds = ["feed1", "feed 2+é", "_feed%203", "a=b:c", ".[x]*"]
    filenames = [f"posts_2025-05-{day:02}.csv" for day in (1, 2, 3, 5, 9, 20, 32)] + [
        "posts_2025-05-04.csv.tmp",
        "x.csv",
    ]
    urls = [
        "/?q=Flood",
        "/?faq=1&q=a+b%2B%C3%A9&q=z#x",
        "/?q=100% sure",
        "/#?q=z",
        "/?q&q=z",
        "/?Q=z",
        "/?x=?q=z",
    ]
    return {
        **make_model_tables(),
        "places": PLACES,
        "disaster_terms": TERMS,
        "search_pages": [
            (
                page_id,
                f"https://social.example{choice(urls)}",
                make_timestamp(),
                make_page_html(),
            )
            for page_id in range(80)
        ],
        "pages": [
            (1, None, None),
            (
                2,
                "",
                "<article><p>a<b><P>&amp;lt;<br>b</article><article></article><ARTICLE><p>c",
            ),
        ],
        "daily_files": [
            (f"{feed}/{filename}", make_csv_content())
            for feed in feeds
            for filename in filenames
            if rng.random() < 0.8
        ],
        "daily_posts": [
            (choice(IDS), choice(TEXTS), make_timestamp().date()) for _ in range(400)
        ],
        "topic_messages": [
            (
                offset,
                choice([0, 0, 1]),
                choice(["disaster-posts"] * 9 + ["test"]),
                None,
                make_message(),
                make_timestamp(),
                0,
            )
            for offset in rng.sample(
                [*range(-5, 500), *range(99_900, 100_200), 2**40], 700
            )
        ],
        "extractor_replies": [
            (
                reply_id,
                choice(TEXTS[1:-1]),
                make_timestamp(),
                choice([200] * 9 + [None, 500]),
                choice([None, 0, 5, 2**31 - 1]),
                make_extractor_body(),
            )
            for reply_id in rng.sample(range(-50, 500), 150)
        ],
        "report_history": [
            (
                choice(IDS),
                choice(TEXTS[1:]),
                choice(DISASTERS),
                choice(LOCATIONS),
                choice([0.5, 0.7311]),
                make_timestamp(),
            )
            for _ in range(1200)
        ]
        + [("a", text, "None", "None", 0.5, may_timestamp(1)) for text in TEXTS[1:]]
        * 2,
        "post_labels": [
            (
                label_id,
                choice(IDS),
                choice(TEXTS),
                *make_labels(),
                choice([True, False]),
            )
            for label_id in range(300)
        ],
    }
