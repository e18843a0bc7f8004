"""Toxicity scores by weak supervision.

Voters are insults from a small lexicon and patterns (words, word beginnings, and
beginnings that several words of a text share) that stand out in texts marked as toxic.  Each votes "toxic" where it occurs.  A
generative label model estimates how often every voter fires in either class and
which voters fire together, and turns their votes into the probability that a text
is toxic.  A linear classifier learns these probabilities and scores all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrends.llm.stored import stored

LEXICON = (
    "idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting",
    "clown", "dumb", "bastard", "bitch", "asshole", "retard", "filth", "vermin", "kys",
)
#: Marked documents that the voters and the classifier learn from at most (about).
SAMPLE = 10_000
#: Lengths of word beginnings that may become a voter, besides whole words.
BEGINNINGS = (4, 5, 6, 7)
MOST_VOTERS = 400
#: A pattern votes if this many marked texts hold it, toxic ones this much more often.
LEAST_TEXTS, LEAST_LIFT = 8, 50.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


_TABLE = {c: c + 32 if 65 <= c <= 90 else " " for c in range(128) if not (chr(c).islower() or chr(c).isdigit())}


def patterns_in(text: str | None) -> set[str]:
    """The words of a text, ended by a space, and their beginnings; + marks those of several words."""
    words = set((text or "").translate(_TABLE).split(" ")) - {""}
    starts = Counter(word[:n] for word in words for n in BEGINNINGS if len(word) >= n)
    return {word + " " for word in words} | starts.keys() | {start + "+" for start, n in starts.items() if n > 1}


def found_voters(marked: DataFrame, toxic: int, others: int) -> list[str]:
    """Patterns far more frequent in toxic texts; ``marked`` has text and toxic."""

    @F.pandas_udf("array<string>")
    def patterns(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(patterns_in(text)) for text in texts], dtype=object)

    rate = (F.col("hits") + 0.1) / (toxic + 1) / ((F.col("n") - F.col("hits") + 0.1) / (others + 1))
    found = (
        marked.select("toxic", F.explode(patterns("text")).alias("pattern"))
        .groupBy("pattern")
        .agg(F.sum("toxic").alias("hits"), F.count("*").alias("n"))
        .where((F.col("n") >= LEAST_TEXTS) & (rate >= LEAST_LIFT))
        .orderBy(F.desc("hits"), "pattern")
        .limit(MOST_VOTERS)
    )
    return [row["pattern"] for row in found.collect()]


def shortest(patterns: set[str]) -> list[str]:
    """The patterns that begin with no other one, which would fire wherever they do."""
    kept: list[str] = []
    for pattern in sorted(patterns):  # a beginning comes before all that it begins
        if not kept or not pattern.startswith(kept[-1]):
            kept.append(pattern)
    return kept


def fired(voters: list[str]) -> Callable[[str | None], list[int]]:
    """A function that lists the voters with a vote on a text."""
    places = {voter: k for k, voter in enumerate(voters)}

    def votes(text: str | None) -> list[int]:
        return sorted(places[pattern] for pattern in places.keys() & patterns_in(text))

    return votes


def label_model(votes: np.ndarray, marks: np.ndarray, toxic_share: float, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from a 0/1 matrix of texts by voters.

    Expectation-maximisation estimates each voter's firing rate in both classes.
    Voters that fire together beyond what the class explains share their weight in the
    texts where they do.  A
    voter that does not fire abstains, since most toxic texts hold few of the patterns;
    so the share of toxic texts is given, not estimated.  The texts' own marks (0 or 1)
    count as much as the votes when the rates are estimated.
    """
    chance = marks
    for _ in range(rounds):
        belief = (chance + marks) / 2
        on_yes = (belief @ votes + 0.5) / (belief.sum() + 1)
        on_no = ((1 - belief) @ votes + 0.01) / ((1 - belief).sum() + 1)
        left = votes - np.outer(belief, on_yes) - np.outer(1 - belief, on_no)
        spread = np.sqrt((left * left).sum(axis=0)) + 1e-9
        together = np.clip(left.T @ left / np.outer(spread, spread), 0, 1)
        company = np.maximum(votes @ np.where(together > 0.1, together, 0), 1)
        odds = (votes / company) @ np.maximum(np.log(on_yes / on_no), 0)
        chance = _sigmoid(np.log(toxic_share / (1 - toxic_share)) + odds)
    return chance


def linear_classifier(votes: np.ndarray, chance: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic-regression weights, the constant last, fitted to probabilities."""
    inputs = np.column_stack([votes, np.ones(len(votes))])
    weights = np.zeros(inputs.shape[1])
    scale = np.maximum(inputs.T @ inputs.sum(axis=1), 4) / 4  # steps this short always descend
    for _ in range(steps):
        slope = inputs.T @ (_sigmoid(inputs @ weights) - chance) / scale
        slope[:-1] += 0.002 * weights[:-1]
        weights -= slope
    return weights


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its id and a toxicity score from 0 to 1, from the text alone.

    ``labels`` holds an id and ``toxic`` (0 or 1) for texts to learn from; about
    ``SAMPLE`` of them are used.  Null and empty texts get the score of a text without
    votes.  Without labels the lexicon alone votes.
    """
    step = max(1, labels.count() // SAMPLE)
    chosen = labels.where(F.col("toxic").isNotNull() & (F.pmod(F.xxhash64(id_col), F.lit(step)) == 0))
    chosen = stored(chosen.select(id_col, F.col("toxic").cast("int").alias("toxic")), "toxic-labels")
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    marked = stored(texts.join(F.broadcast(chosen), id_col).select("text", "toxic"), "toxic-sample")
    toxic, count = marked.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    voters = shortest({*(f"{word} " for word in LEXICON), *found_voters(marked, toxic, count - toxic)})
    votes = fired(voters)

    @F.pandas_udf("array<int>")
    def voted(some: pd.Series) -> pd.Series:
        return some.map(votes, na_action=None)

    rows = marked.select(voted(F.col("text")).alias("v"), "toxic").collect()
    matrix = np.zeros((len(rows) + 1, len(voters)), np.float32)  # one text without votes, if all else is missing
    for k, row in enumerate(rows):
        matrix[k, row["v"]] = 1
    marks = np.array([*(row["toxic"] for row in rows), 0], float)
    weights = linear_classifier(matrix, label_model(matrix, marks, (toxic + 1) / (count + 10)))

    @F.pandas_udf("double")
    def scored(some: pd.Series) -> pd.Series:
        return pd.Series([float(_sigmoid(weights[votes(text)].sum() + weights[-1])) for text in some])

    return texts.select(id_col, scored(F.col("text")).alias("score"))
