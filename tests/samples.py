"""Builders for test input. All chat turns, users and moderation results here are synthetic."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chatlens.operators.topics import TOPICS
from chatlens.schema import CATEGORY_FIELDS, DELIVERY_SCHEMA
from chatlens.sources.small import create_small_df

# The day before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 8)

LEXICON = [
    ("good", "valence", 1.9),
    ("great", "valence", 3.1),
    ("bad", "valence", -2.5),
    ("poor", "valence", -1.9),
    ("meh", "valence", -0.1),
    ("naïve", "valence", -1.1),
    (":)", "valence", 2.0),
    (":d", "valence", 2.9),
    ("very", "booster", None),
    ("slightly", "dampener", None),
    ("not", "negator", None),
    ("isn't", "negator", None),
]
TEXT_FRAGMENTS = [token for token, _, _ in LEXICON] + """
    GOOD Bad (great), NAÏVE but BUT, "not" ! ?? ... a I. the table exam forest 😀 “good” 42
""".split()
SPACES = [" ", " ", " ", "  ", "\n", "\t", "\r\n", "\v", "\f", "\N{NO-BREAK SPACE}"]


def lexicon_table(spark, rows=LEXICON):
    return create_small_df(spark, rows, "token string, kind string, valence double")


def entry(flagged, *categories):
    """Build a moderation entry with only the given categories set."""
    return {
        "flagged": flagged,
        "categories": {field: field in categories for field in CATEGORY_FIELDS},
        "category_scores": {
            field: 0.9 * (field in categories) for field in CATEGORY_FIELDS
        },
    }


CLEAN, HATE = entry(False), entry(True, "hate")


def make_chat(conversation_id="c", contents=("good",), entries=(CLEAN,), **overrides):
    """Build an English delivery record whose messages alternate between user and assistant."""
    messages = [
        {"content": content, "role": ("user", "assistant")[index % 2]}
        for index, content in enumerate(contents)
    ]
    return {
        "conversation_id": conversation_id,
        "conversation": messages,
        "openai_moderation": entries,
        "language": "English",
        "user_hash": "u",
        "started_at": START,
        "received_at": overrides.get("started_at") or START,
    } | overrides


def deliveries(spark, chats):
    rows = [[row.get(name) for name in DELIVERY_SCHEMA.names] for row in chats]
    return create_small_df(spark, rows, DELIVERY_SCHEMA)


def random_edge_case_text(rng):
    if rng.random() < 0.15:
        return rng.choice([None, "", " ", "\n"])
    return "".join(
        rng.choice(TEXT_FRAGMENTS) + rng.choice(SPACES)
        for _ in range(rng.randint(1, 14))
    )


def write_edge_case_dataset(reference_dir: str, output_dir: Path, seed: int = 7) -> str:
    """Write random tables with nulls, ties and duplicates, using the schemas in `reference_dir`."""
    rng = random.Random(seed)

    def nullable(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def random_array(factory):
        return nullable(
            [nullable(factory(i)) for i in range(rng.choice([0, 1, 2, 4, 4, 7]))]
        )

    def random_entry(_):
        scores = [0.0, 0.05, 0.15, 0.35, 0.5, 0.7, 1.0, rng.random()]
        return {
            "flagged": nullable(rng.random() < 0.25),
            "categories": nullable(
                {f: nullable(rng.random() < 0.1) for f in CATEGORY_FIELDS[:-1]}
            ),
            "category_scores": nullable(
                {f: nullable(rng.choice(scores), 0.02) for f in CATEGORY_FIELDS}
            ),
        }

    texts = [random_edge_case_text(rng) for _ in range(120)]

    def random_message(index):
        role = rng.choice(
            [("user", "assistant")[index % 2]] * 8 + ["User", "system", None]
        )
        return {"content": rng.choice(texts), "role": role}

    def random_chat():
        key = f"{rng.randrange(60):x}"
        started = START + timedelta(minutes=30 * rng.randrange(700))
        return {
            "conversation_id": key,
            "conversation_hash": key,
            "model": rng.choice(["m", "m", "M", None]),
            "language": rng.choice(
                ["English"] * 12 + ["english", "English ", "n/a", "", None]
            ),
            "turn": nullable(rng.randrange(5)),
            "conversation": random_array(random_message),
            "openai_moderation": random_array(random_entry),
            "second_opinion": random_array(
                lambda _: {"toxicity": nullable(rng.randrange(5) / 4)}
            ),
            "user_hash": nullable(
                rng.choice(["gateway", f"u{rng.randrange(25)}", "é"])
            ),
            "started_at": nullable(started),
            "received_at": started
            + timedelta(hours=rng.choice([-1, 0, 1, 1, 24, 25, 720, 721])),
        }

    def label_texts(column, labels):
        return [
            {"id": 3 * i, "text": t, column: rng.choice(labels)}
            for i, t in enumerate(texts)
        ]

    chats = [random_chat() for _ in range(200)]
    tables = {
        "chats_a": chats[:140] + chats[:10],
        "chats_b": chats[130:] + chats[-5:],
        "opinions": label_texts(
            "actual_polarity", ["positive", "negative", "Neutral", None]
        ),
        "topic_texts": label_texts("actual_topic", [*TOPICS[2:], "sports", None]),
        "documents": [
            {"doc_id": i, "text": text, "lang": rng.choice(["en", "en", "de", None])}
            for i, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": i, "toxic": rng.choice([0, 0, 1, 2, None])}
            for i in range(9, 130)
        ],
        "conversations": [
            {
                "conv_id": i % 9,
                "turn": nullable(i % 4),
                "role": nullable("user", 0.5),
                "text": text,
            }
            for i, text in enumerate(texts * 2)
        ],
        "embeddings": [
            {"vec_id": i, "embedding": values}
            for i, values in enumerate(
                [None, [1.0], [0.0] * 10, [1e30] + [5.0] * 9 + [None], [None] * 10]
                + [[value] + [0.0] * 9 for value in (float("nan"), float("-inf"), None)]
            )
        ],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    for name in ("head_weights", "prompt_weights"):
        shutil.copyfile(
            f"{reference_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    lexicon = pa.table(list(zip(*LEXICON)), ["token", "kind", "valence"])
    pq.write_table(lexicon, output_dir / "lexicon.parquet")
    return str(output_dir)
