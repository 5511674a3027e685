"""Test data builders. All documents, pages and URLs are synthetic."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from chatlens.sources.small import create_small_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id key node state slab length host vote score kept ids a.b".split()
)

SYLLABLES = {
    "de": "sch ein ung ver keit ach lich ö ü ber pf ge".split(),
    "en": "th ing ed ly wh ea sh ou ble nd tion re".split(),
    "fr": "eau é que aux oi è ment eux ç elle ier ou".split(),
}


def random_text(rng, word_count, language="en"):
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(word_count)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ids_of(binary):
    return np.frombuffer(binary, "<u4").tolist()


def as_binary(ids):
    return np.array(ids, "<u4").tobytes()


def create_documents_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def edge_case_documents():
    """Return (doc_id, text) rows with nulls, blanks, duplicate texts and rows, and a very long text."""
    rng = random.Random(3)
    passage = random_text(rng, 60)
    original = random_text(rng, 200)
    texts = [
        None,
        "",
        " ",
        "\n\t",
        "one",
        " one",
        "one\v",
        "ONE",
        "a\N{NO-BREAK SPACE}b",
        "a b",
    ]
    texts += [
        original,
        original,
        original.replace(" ", "\r\n "),
        original + " more",
        None,
    ]
    texts += [
        f"{random_text(rng, 90 + n)} {passage}\n{random_text(rng, 70)}"
        for n in range(9)
    ]
    texts += [
        random_text(rng, 30_000) + " " + passage,
        "x" * 5000,
        "ha " * 400,
        "😀 中文 ▁ \0 İ ΟΔΟΣ",
    ]
    rows = [(3 * index - 9, text) for index, text in enumerate(texts)]
    rows += [
        rows[10],
        rows[4],
        (rows[15][0], passage),
        (None, original),
        (None, random_text(rng, 20)),
    ]
    rng.shuffle(rows)
    return rows


def edge_case_pages():
    """Return (page_id, url, html) rows with payload sizes around the deduplication threshold."""
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4
    bodies = [None, "", "x" * 99, "é" * 50, warc_like_body, "<p>" + "long " * 50_000]
    urls = [
        None,
        "",
        "https://a.example/ü b\r\nWARC-Type: revisit",
        "http://b.example/?q=1#top",
    ]
    rows = [(50 - n, urls[n % 4], bodies[n % 6]) for n in range(18)]
    return [
        *rows,
        rows[-1],
        rows[-3],
        (None, urls[3], bodies[3]),
        (None, None, "y" * 100),
    ]


def write_edge_case_dataset(output_dir: Path) -> str:
    rng = np.random.default_rng(0)
    ids, texts = zip(*edge_case_documents())
    vectors = rng.normal(size=(400, 6)).tolist()
    vectors[100:110] = [[1.0, 0, 0, 0, 0, 0]] * 10
    vectors[48:54] = [
        None,
        [],
        [0.0] * 6,
        [None] + [1.0] * 5,
        [np.nan] * 6,
        [1.0] * 5 + [-np.inf],
    ]
    vectors[150:152] = [[1.0, 2.0], [2.0, 1.0]]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": [("en", "en", None)[n % 3] for n in range(len(ids))],
            "source": [("hot", "hot", "", None)[n % 4] for n in range(len(ids))],
            "n_chars": [text and len(text) or None for text in texts],
        },
        "labels": {
            "doc_id": ids * 2,
            "toxic": ([0, 0, 1, None, 7] * len(ids))[: 2 * len(ids)],
        },
        "pages": dict(zip(("page_id", "url", "html"), zip(*edge_case_pages()))),
        "embeddings": {
            "vec_id": [*range(399), None],
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_dataset(template_dir: str, output_dir: Path) -> str:
    for table_path in Path(template_dir).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)
