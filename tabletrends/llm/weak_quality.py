"""Quality scores from weak labels.

Simple rules of thumb each call a text good or bad, or abstain.  They overlap and err,
so expectation-maximisation estimates how often each is right in either class, from
how often every combination of votes occurs among all texts.  The resulting
probabilities label a sample, from which a linear scorer learns over hashed features;
it also judges texts on which the rules abstain or disagree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrends.llm.stored import stored
from tabletrends.llm.words import SPACES, Tokenizer, byte_set

#: Texts that the linear scorer learns from (about; at most twice as many).
SAMPLE = 8_000
#: Slots that features are hashed to.
SLOTS = 1024
#: Words in a row within which repetition is measured, so that length does not matter.
SPAN = 64
BAD, GOOD, ABSTAIN = 0, 1, 2
#: Share of good texts that a rule objects to at most; kinds of bad text that only one
#: rule knows would else pass for its errors.
FALSE_ALARMS = 0.005

#: Measure, the value up to which a text looks good, and the value from which it looks bad.
RULES = (
    ("symbols", 0.05, 0.20),  # of #*$%&|<>{}\ and the like per word
    ("exclamations", 0.05, 0.20),  # exclamation marks per word
    ("capitals", 0.15, 0.40),  # share of A-Z among the letters A-Z and a-z
    ("stutters", 0.02, 0.15),  # share of words equal to the one before
    ("repeats", 0.50, 0.75),  # share of words seen before within their span
    ("lines", 0.10, 0.40),  # share of lines equal to an earlier one
    ("digits", 0.15, 0.40),  # share of bytes that are digits
    ("length", 12.0, 20.0),  # mean bytes per word
)

_symbol, _digit = byte_set(b"#*$%&|<>{}\\^~=_"), byte_set(b"0123456789")
_upper, _lower = byte_set(bytes(range(65, 91))), byte_set(bytes(range(97, 123)))
_tokenizer = Tokenizer(SPACES, lower=True)


def _repeats(words: np.ndarray) -> float:
    """Share of words that stand earlier in the same span of ``SPAN`` words."""
    spans = np.arange(len(words)) // SPAN
    order = np.lexsort((words, spans))
    same = (words[order][1:] == words[order][:-1]) & (spans[order][1:] == spans[order][:-1])
    return float(same.sum()) / len(words)


def measures(text: bytes | None) -> np.ndarray | None:
    """The values that ``RULES`` judge, in their order; None for a text without words."""
    words = _tokenizer.hashes(text)
    if not len(words):
        return None
    raw = np.frombuffer(text, np.uint8)
    seen = np.bincount(raw, minlength=256)
    capitals, small = seen[_upper].sum(), seen[_lower].sum()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return np.array([
        seen[_symbol].sum() / len(words),
        seen[ord("!")] / len(words),
        capitals / max(capitals + small, 1),
        float((words[1:] == words[:-1]).sum()) / len(words),
        _repeats(words),
        1 - len(set(lines)) / len(lines),
        seen[_digit].sum() / len(raw),
        (len(raw) - seen[list(SPACES)].sum()) / len(words),
    ])


def votes(found: np.ndarray | None) -> list[int] | None:
    """Each rule's vote on a text with these measures."""
    if found is None:
        return None
    return [
        GOOD if value <= good else BAD if value >= bad else ABSTAIN for value, (_, good, bad) in zip(found, RULES)
    ]


def features(text: bytes | None, found: np.ndarray) -> np.ndarray:
    """Shares of hashed byte pairs, and the steps that each measure has reached."""
    raw = np.frombuffer(text, np.uint8).astype(np.int64)
    pairs = (raw[:-1] * 256 + raw[1:]) * 2654435761 % (1 << 32) * SLOTS >> 32
    out = np.sqrt(np.bincount(pairs, minlength=SLOTS) / len(raw))
    for k, (value, (_, good, bad)) in enumerate(zip(found, RULES)):
        reached = min(int(4 * value / (good + bad)), 7)
        out[[(k * 8 + step + 1) * 40503 % SLOTS for step in range(reached)]] += 0.25
    return out


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text is good, for each row of votes that ``counts`` texts share.

    Votes are taken as independent given the class.  Most rules find nothing wrong in
    most bad texts, so the estimate starts with one objection as enough.
    """
    one_hot = np.stack([patterns == vote for vote in (BAD, GOOD, ABSTAIN)], axis=-1).astype(float)
    chance = np.where(one_hot[..., BAD].any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        sides = []
        for belief, side in ((chance, GOOD), (1 - chance, BAD)):
            weight = belief * counts
            rates = np.einsum("p,pkv->kv", weight, one_hot) + 1
            rates /= rates.sum(axis=1, keepdims=True)
            if side == GOOD:
                rates[:, BAD] = np.minimum(rates[:, BAD], FALSE_ALARMS)
            sides.append(np.log(weight.sum() + 1) + np.einsum("pkv,kv->p", one_hot, np.log(rates)))
        chance = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -50, 50)))
    return chance


def linear_scorer(inputs: np.ndarray, chance: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression fitted to probabilities."""
    middle = inputs.mean(axis=0)
    centred = np.column_stack([inputs - middle, np.ones(len(inputs))]).astype(np.float32)
    weights, speed = np.zeros(centred.shape[1], np.float32), np.zeros(centred.shape[1], np.float32)
    pace = 2 / max(float((centred**2).sum(axis=1).mean()), 1)
    for _ in range(steps):
        guess = 0.5 * np.tanh(0.5 * (centred @ weights)) + 0.5
        slope = centred.T @ (guess - chance).astype(np.float32) / len(inputs) + 1e-4 * weights
        speed = 0.9 * speed - pace * slope
        weights = weights + speed
    return weights[:-1].astype(float), float(weights[-1] - weights[:-1] @ middle)


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, the rules' votes and a quality score from 0 (bad) to 1 (good).

    The label model sees the votes on all documents; the scorer learns from about
    ``SAMPLE`` of them.  Null, empty and blank texts score 0 and have no votes.
    Repeated rows score alike.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    @F.pandas_udf("array<int>")
    def voted(some: pd.Series) -> pd.Series:
        return pd.Series([votes(measures(text)) for text in some], dtype=object)

    ballots = stored(texts.select(voted("text").alias("votes")).groupBy("votes").count(), "quality-votes").collect()
    ballots = [row for row in ballots if row["votes"]]  # at most 3 to the number of rules
    total = sum(row["count"] for row in ballots)
    if not total:
        return texts.select(F.col("id").alias(id_col), F.lit(None).cast("array<int>").alias("votes"),
                            F.lit(0.0).alias("score"))
    chances = label_model(np.array([row["votes"] for row in ballots]), np.array([row["count"] for row in ballots]))
    chance_of = {tuple(row["votes"]): float(chance) for row, chance in zip(ballots, chances)}

    @F.pandas_udf("chance double, inputs array<float>")
    def example(some: pd.Series) -> pd.DataFrame:
        rows = []
        for text in some:
            found = measures(text)
            rows.append((None, None) if found is None else (chance_of[tuple(votes(found))], features(text, found)))
        return pd.DataFrame(rows, columns=["chance", "inputs"])

    chosen = F.pmod(F.xxhash64("id", "text"), F.lit(max(1, total // SAMPLE))) == 0
    sample = texts.where(chosen).select(example("text").alias("e")).select("e.*").where("chance is not null")
    sample = sample.limit(2 * SAMPLE).toPandas()
    if sample.empty:
        weights, constant = np.zeros(SLOTS), 0.0
    else:
        weights, constant = linear_scorer(np.stack(sample["inputs"]), sample["chance"].to_numpy())

    @F.pandas_udf("votes array<int>, score double")
    def scored(some: pd.Series) -> pd.DataFrame:
        rows = []
        for text in some:
            found = measures(text)
            odds = -np.inf if found is None else features(text, found) @ weights + constant
            rows.append((votes(found), float(0.5 * np.tanh(0.5 * odds) + 0.5)))
        return pd.DataFrame(rows, columns=["votes", "score"])

    return texts.select(F.col("id").alias(id_col), scored("text").alias("s")).select(id_col, "s.*")


def good(score: Column) -> Column:
    """Whether a quality score is high enough to keep the text."""
    return score >= 0.5
