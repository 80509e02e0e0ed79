"""Judge documents by weak supervision: many rough rules that vote, weighed by how far each can be trusted.

A rule votes that a text is good or bad, or abstains. Nobody labels texts: expectation
maximisation finds the two groups of documents that explain best which votes go
together, and with them how often each rule votes which way in each group. A document's
votes then give the probability that it is good. So one mistaken rule doesn't
lose a document, as it would if all had to pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.shingles import window_hashes, words
from lakemart.llm.shipping import ship_package
from lakemart.sources.workspace import cut_lineage

#: Counts of one text, as columns.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_marks", "n_digits")
SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\v\f\r"
_MARKS = np.array([byte for byte in range(33, 127) if not chr(byte).isalnum()])

#: For each rule, when it votes that a text is bad and when that it is good, as SQL over the measures.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "marks": ("n_marks > 0.6 * n_words", "n_marks < 0.4 * n_words"),
    "capitals": ("n_upper > 0.5 * (n_upper + n_lower)", "n_upper < 0.2 * (n_upper + n_lower)"),
    "digits": ("n_digits > 0.15 * word_chars", "n_digits < 0.05 * word_chars"),
    "word length": ("word_chars < 2.5 * n_words or word_chars > 12 * n_words", "word_chars between 3.5 * n_words and 9 * n_words"),
    "repeated lines": ("n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines and n_lines > 1"),
    "repeated words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
}


def measure(text: str | None) -> tuple[int, ...]:
    """MEASURES of a whole text; a null text has nothing to count.

    Words lie between ASCII white space. ``n_repeat_words`` counts the words in runs
    of three that occur twice or more, the first occurrence included, and
    ``n_dup_lines`` the lines with a word that equal an earlier one.
    """
    data = (text or "").encode("utf-8", "replace")
    often = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    hashes = words(text, fold=False)[0]
    runs = window_hashes(hashes, 3)
    repeated = np.zeros(len(hashes), bool)
    if len(runs):
        _, group, size = np.unique(runs, return_inverse=True, return_counts=True)
        again = np.flatnonzero(size[group] > 1)
        for i in range(3):
            repeated[again + i] = True
    seen, lines, doubled = set(), 0, 0
    for line in data.split(b"\n"):
        if line.strip(_WHITE):
            lines += 1
            doubled += line in seen
            seen.add(line)
    characters = len(data) - often[0x80:0xC0].sum()  # without the bytes that continue one
    return (len(hashes), int(characters - often[list(_WHITE)].sum()), int(often[list(SYMBOLS)].sum()), doubled, int(repeated.sum()),
            lines, int(often[65:91].sum()), int(often[97:123].sum()), int(often[_MARKS].sum()), int(often[48:58].sum()))


def measured(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add a column that holds the MEASURES of each text; one of that name is replaced."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(", ".join(f"{x} long" for x in MEASURES))
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(x) for x in texts], columns=list(MEASURES))

    return docs.withColumn(into, measures(F.col(f"`{text}`").cast("string")))


def votes(rules: Mapping[str, tuple[str, str]]) -> Column:
    """An array with each rule's vote: 0 for bad, 1 for good, 2 if it abstains."""
    return F.array(*[F.when(F.expr(bad), 0).when(F.expr(good), 1).otherwise(2) for bad, good in rules.values()])


@dataclass(frozen=True)
class VoteModel:
    good_share: float
    #: By rule, group (bad, good) and vote (bad, good, none): how often it occurs.
    rates: np.ndarray

    def log_odds(self, cast: np.ndarray) -> np.ndarray:
        """Log odds that documents with these votes, one row each, are good."""
        gain = np.log(self.rates[:, 1] / self.rates[:, 0])
        return np.log(self.good_share / (1 - self.good_share)) + gain[np.arange(cast.shape[1]), cast].sum(1)

    def probability(self, cast: Column) -> Column:
        """The same as a column, from 0 to 1."""
        gain = np.log(self.rates[:, 1] / self.rates[:, 0])
        odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for i, (bad, good, none) in enumerate(gain.tolist()):
            odds = odds + F.when(cast[i] == 0, bad).when(cast[i] == 1, good).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def fit_votes(cast: np.ndarray, documents: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation maximisation over the kinds of votes and the number of documents of each.

    At first a document counts as bad as far as rules that take sides vote so. The group
    that begins as the good one keeps that name.
    """
    if not len(cast):
        return VoteModel(0.5, np.full((0, 2, 3), 1 / 3))
    against, sides = (cast == 0).sum(1), np.maximum((cast < 2).sum(1), 1)
    good = np.clip(1 - 2 * against / sides, 0.05, 0.95)
    chosen = cast[:, :, None] == np.arange(3)  # kind, rule, vote
    model = None
    for _ in range(rounds):
        share = np.stack([documents * (1 - good), documents * good])
        rates = np.einsum("gk,krv->rgv", share, chosen) + 0.5  # no vote is impossible
        total = share.sum(1)
        model = VoteModel(float((total[1] + 1) / (total.sum() + 2)), rates / rates.sum(2, keepdims=True))
        before, good = good, 1 / (1 + np.exp(-np.clip(model.log_odds(cast), -500, 500)))
        if np.abs(good - before).max() < 1e-6:
            break
    return model


def fit(docs: DataFrame, rules: Mapping[str, tuple[str, str]] = RULES) -> VoteModel:
    """Fit on all documents, given their measures as columns.

    Documents are counted by their votes first, so that the driver gets one row for each kind
    of votes: 3 to the number of rules at most.
    """
    kinds = docs.groupBy(votes(rules).alias("votes")).count().collect()
    return fit_votes(np.array([x["votes"] for x in kinds], int).reshape(len(kinds), len(rules)), np.array([x["count"] for x in kinds], float))


def judge(docs: DataFrame, rules: Mapping[str, tuple[str, str]] = RULES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each document: its key, the MEASURES and ``quality``, the probability that it is good.

    The rules are weighed on all documents that have words. A text without words, or
    null, has quality 0. Rows that repeat a key are judged each by its own text.
    """
    found = cut_lineage(measured(docs.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text")), "_text")
                        .select("_key", "measures.*"))
    model = fit(found.where("n_words > 0"), rules)
    quality = F.when(F.col("n_words") > 0, model.probability(votes(rules))).otherwise(0.0)
    return found.select(F.col("_key").alias(key), *MEASURES, quality.alias("quality"))
