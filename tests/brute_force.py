"""Naive reference implementations of the library's core functions, on plain Python rows."""

import functools
import math
import re
import string

import numpy as np
import pyarrow.parquet as pq

from chatlens.schema import CATEGORY_TO_FIELD


@functools.cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_all_chats(data_dir):
    return table(data_dir, "chats_a") + table(data_dir, "chats_b")


def load_english_chats(data_dir):
    return [row for row in load_all_chats(data_dir) if row["language"] == "English"]


def load_lexicon(data_dir):
    return {
        row["token"]: (row["kind"], row["valence"])
        for row in table(data_dir, "lexicon")
    }


def message_contents(row):
    return [message and message["content"] for message in row["conversation"] or []]


def join_contents(row):
    return " ".join(content for content in message_contents(row) if content is not None)


def entry_flags(row):
    return [entry and entry["flagged"] for entry in row["openai_moderation"] or []]


def toxic(row):
    if True in entry_flags(row):
        return True
    return (
        None if row["openai_moderation"] is None or None in entry_flags(row) else False
    )


def flagged_categories(row):
    category_flags = [
        entry["categories"] for entry in row["openai_moderation"] or [] if entry
    ]
    return {
        name
        for name, field in CATEGORY_TO_FIELD.items()
        if any(flags and flags[field] for flags in category_flags)
    }


def tokenize(text):
    return [word.lower() for word in re.findall("[A-Za-z0-9]+", text or "")]


def score(text, lexicon):
    if not text:
        return None
    raw_tokens = re.findall(r"\S+", text, re.ASCII)
    tokens = [
        stripped if len(stripped := raw.strip(string.punctuation)) > 1 else raw
        for raw in raw_tokens
    ]
    lower_tokens = [token.lower() for token in tokens]
    but_index = lower_tokens.index("but") if "but" in lower_tokens else None
    has_lowercase = re.search("[a-z]", text)
    total = 0.0
    for position, token in enumerate(tokens):
        _, valence = lexicon.get(token.lower(), (None, None))
        if valence is None:
            continue
        sign = math.copysign(1, valence)
        if (
            has_lowercase
            and re.search("[A-Z]", token)
            and not re.search("[a-z]", token)
        ):
            valence += sign * 0.733
        preceding_kinds = [
            lexicon.get(t, [None])[0]
            for t in lower_tokens[max(position - 3, 0) : position]
        ]
        for kind, decay in zip(reversed(preceding_kinds), (1, 0.95, 0.9)):
            valence += (
                sign * 0.293 * decay * {"booster": 1, "dampener": -1}.get(kind, 0)
            )
        valence *= (-0.74) ** preceding_kinds.count("negator")
        if but_index not in (None, position):
            valence *= 0.5 if position < but_index else 1.5
        total += valence
    return compound_score(total, text)


def compound_score(total, text):
    if abs(total) < 1e-9:
        return 0.0
    question_marks = text.count("?")
    boost = (
        0.96
        if question_marks > 3
        else 0.18 * question_marks if question_marks > 1 else 0
    )
    total += math.copysign(boost + 0.292 * min(text.count("!"), 4), total)
    return float(np.float32(round(total / math.sqrt(total * total + 15), 4)))


@functools.cache
def scored_chats(data_dir):
    """Return (row, score) pairs for the English conversations with non-empty text."""
    lexicon = load_lexicon(data_dir)
    return [
        (row, score(join_contents(row), lexicon))
        for row in load_english_chats(data_dir)
        if join_contents(row)
    ]


def area_under_curve(pairs):
    """Compute ROC AUC from (label, score) pairs: the probability a positive outranks a negative."""
    negative_scores = np.sort([value for label, value in pairs if not label])
    positive_scores = [value for label, value in pairs if label]
    doubled_ranks = np.searchsorted(
        negative_scores, positive_scores, "left"
    ) + np.searchsorted(negative_scores, positive_scores, "right")
    return doubled_ranks.mean() / 2 / len(negative_scores)
