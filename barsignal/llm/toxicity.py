"""Toxicity scores of texts whose insults may be disguised.

Disguises are undone as a noisy channel: a suspicious token ("1d10t", "l.o.s.e.r",
"trrrash", "m o r o n") becomes a lattice of the letters that each character may stand
for, and a Viterbi search picks the reading that a character language model, counted
over the whole corpus, finds likeliest. A logistic model then scores the restored
words. Its features are words and word beginnings, so that inflected and compound
forms count too.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Character classes of the language model: word boundary, a to z, other letters.
ALPHABET = 28
ORDER = 4
#: Labelled documents of each class that the logistic model is fitted on, at most.
SAMPLE_ROWS = 10_000
MIN_TOXIC_ROWS = 4
PREFIXES = range(3, 9)
TOXIC_SCORE = 0.7

#: Letters that a character may stand for besides itself.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
            "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
SEPARATORS = " .-_*~"
#: Log-probability costs of a letter written as another character, dropped or repeated.
SUBSTITUTED, DROPPED, REPEATED = -0.5, -0.5, -1.0

SPACED = re.compile(r"(?<!\w)\w(?:[ .\-_*]{1,2}\w(?!\w)){2,}")
ORNAMENT = re.compile(r"([^\w\s])\1\1+")
EDGES = ".,;:?!\"'()[]{}<>#%&=/\\^`"
RUN = re.compile(r"(\w)\1\1")
LETTERS = re.compile(r"[^\W\d_]+")


def plain_letters(text: str) -> str:
    """Lower case without accents."""
    text = text.lower()
    if text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def letter_class(char: str) -> int:
    char = plain_letters(char)[:1]
    return ord(char) - 96 if "a" <= char <= "z" else ALPHABET - 1 if char.isalpha() else 0


def smoothed(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of the last axis given the others, backed off over shorter contexts.

    Witten-Bell smoothing: a context passes on weight by the number of different
    characters that were seen after it.
    """
    size, order = counts.shape[-1], counts.ndim
    chance = np.full(size, 1 / size)
    for n in range(1, order + 1):
        seen = counts.sum(axis=tuple(range(order - n))).astype(float)
        kinds = np.maximum(1, (seen > 0).sum(axis=-1, keepdims=True))
        chance = (seen + kinds * chance) / (seen.sum(axis=-1, keepdims=True) + kinds)
    return np.log(chance).astype(np.float32)


def character_model(docs: DataFrame) -> np.ndarray:
    """Character language model over all texts; its size depends on the alphabet alone."""
    classes = np.array([letter_class(chr(i)) for i in range(256)], dtype=np.int32)
    cells = ALPHABET ** ORDER

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(cells, dtype=np.int64)
        for part in parts:
            for text in part["text"].dropna():
                codes = classes[np.frombuffer(f" {text} ".encode("latin-1", "replace"), np.uint8)]
                grams = codes[:-3]
                for i in range(1, ORDER):
                    grams = grams * ALPHABET + codes[i:len(codes) - ORDER + 1 + i]
                if len(grams) > cells // 8:
                    total += np.bincount(grams, minlength=cells)
                else:
                    np.add.at(total, grams, 1)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"gram": found, "n": total[found]})

    grams = (docs.select("text").mapInPandas(count, "gram long, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(cells, dtype=np.int64)
    counts[grams["gram"].to_numpy(dtype=np.int64)] = grams["n"]
    return smoothed(counts.reshape((ALPHABET,) * ORDER))


class Restorer:
    """Undoes leetspeak, spacing and repetition in single tokens."""

    def __init__(self, model: np.ndarray):
        self.model = model

    def restore(self, token: str) -> str:
        """The likeliest reading of a disguised token; it may consist of several words."""
        runs: list[list] = []
        for char in plain_letters(token):
            if runs and runs[-1][0] == char:
                runs[-1][1] += 1
            else:
                runs.append([char, 1])
        # Best log-probability and text (a linked list) for each last three classes.
        beam = {(0, 0, 0): (0.0, None)}
        for char, times in runs:
            options = [(x, SUBSTITUTED) for x in READINGS.get(char, "")]
            if char.isalpha():
                options.append((char, 0.0))
                if times > 1:
                    options = [(x, c + (REPEATED if times == 2 else 0)) for x, c in options] \
                        + [(x * 2, c + (REPEATED if times > 2 else 0)) for x, c in options]
            elif char in SEPARATORS:
                options += [("", 0.0 if char == " " else DROPPED), (" ", 0.0)]
            elif not options or char.isdigit():
                options.append((" ", DROPPED))
            new: dict[tuple, tuple] = {}
            for state, (score, text) in beam.items():
                for letters, cost in options:
                    at, total, tail = state, score + cost, text
                    for letter in letters:
                        code = letter_class(letter)
                        total += float(self.model[at][code])
                        at, tail = (*at[1:], code), (tail, letter)
                    if at not in new or total > new[at][0]:
                        new[at] = (total, tail)
            beam = new
        _, tail = max(((score + float(self.model[at][0]), tail) for at, (score, tail) in beam.items()),
                      key=lambda x: x[0])
        letters = []
        while tail:
            tail, letter = tail
            letters.append(letter)
        return "".join(reversed(letters))

    def words(self, token: str) -> list[str]:
        """The plain words that a space-separated token holds, restored if it looks disguised."""
        core = ORNAMENT.sub(" ", token).strip(EDGES + " ")
        if core.isalpha() and not RUN.search(core):
            return [core.lower()]
        if not any(map(str.isalpha, core)):
            return []
        return LETTERS.findall(core.lower()) + LETTERS.findall(self.restore(core))


def features(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in PREFIXES if n <= len(word))]


class Tokens(dict):
    """What ``look_up`` finds for each token, kept for the tokens of a worker's documents."""

    SIZE = 500_000

    def __init__(self, restorer: Restorer, look_up):
        super().__init__()
        self.restorer, self.look_up = restorer, look_up

    def __missing__(self, token: str):
        if len(self) >= self.SIZE:
            self.clear()
        found = self[token] = self.look_up(
            {f for word in self.restorer.words(token) for f in features(word)})
        return found

    def of(self, text: str) -> set:
        """Everything found in a whole text."""
        tokens = set(text.split())
        tokens.update(m.group() for m in SPACED.finditer(text))
        return set().union(*filter(None, map(self.__getitem__, tokens)))


def _sample(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` of at most about ``SAMPLE_ROWS`` rows of each class."""
    labels = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    rows = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("toxic") == 1, SAMPLE_ROWS / rows.get(1, 1)).otherwise(SAMPLE_ROWS / rows.get(0, 1))
    return labels.filter(place < share)


def _fit(rows: list[np.ndarray], toxic: np.ndarray, n: int, penalty: float = 1e-4,
         steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty, by accelerated gradient descent.

    ``rows`` list the features that each example has, out of ``n``. The last weight is the bias.
    """
    sizes = np.array([len(found) + 1 for found in rows])
    feature = np.concatenate([np.append(found, n) for found in rows]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), sizes)
    step = 4 / max(1.0, float((sizes.astype(float) ** 2).mean() ** 0.5))
    weights = ahead = np.zeros(n + 1)
    balance = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (toxic == 0).sum()))
    for i in range(steps):
        margin = np.bincount(row, ahead[feature], len(rows))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * balance
        new = ahead - step * (np.bincount(feature, error[row], n + 1) + penalty * np.append(ahead[:n], 0))
        weights, ahead = new, new + i / (i + 3) * (new - weights)
    return weights[:n], float(weights[n])


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for toxic) of every document.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) are the rows to learn from; only texts serve
    as inputs. Null and empty texts score like a text without any telling word. Without
    labels of both classes every score is 0. Repeated documents are scored one by one.
    """
    docs = docs.select("doc_id", "text")
    restorer = Restorer(character_model(docs))
    examples = docs.dropna().join(F.broadcast(_sample(labels)), "doc_id").dropDuplicates(["text"])

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, seen = Tokens(restorer, frozenset), {0: Counter(), 1: Counter()}

        def rows() -> pd.DataFrame:
            found = pd.DataFrame([(f, n, t) for t, c in seen.items() for f, n in c.items()],
                                 columns=["feature", "n", "toxic"])
            for c in seen.values():
                c.clear()
            return found

        for part in parts:
            for text, toxic in zip(part["text"], part["toxic"]):
                seen[toxic].update(tokens.of(text))
                if sum(map(len, seen.values())) > 500_000:
                    yield rows()
        yield rows()

    # As many features as the bounded sample of labelled rows gives.
    toxic, clean = (F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)) for t in (1, 0))
    telling = (examples.mapInPandas(count, "feature string, n long, toxic int")
               .groupBy("feature").agg(toxic.alias("toxic"), clean.alias("clean"))
               .filter((F.col("toxic") >= MIN_TOXIC_ROWS) & (F.col("toxic") > 4 * F.col("clean")))
               .toPandas()["feature"])
    index = {f: i for i, f in enumerate(sorted(telling))}

    def known(found: set[str]) -> tuple[int, ...]:
        return tuple(index[f] for f in found if f in index)

    def incidence(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens(restorer, known)
        for part in parts:
            yield pd.DataFrame({"toxic": part["toxic"], "found": [sorted(tokens.of(t)) for t in part["text"]]})

    table = examples.mapInPandas(incidence, "toxic int, found array<int>").toPandas()
    if table["toxic"].nunique() < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    weights, bias = _fit([np.array(x, dtype=int) for x in table["found"]], table["toxic"].to_numpy(), len(index))

    def scores(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens(restorer, known)
        for part in parts:
            margin = np.array([bias + weights[list(tokens.of(t))].sum() if t else bias for t in part["text"]])
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": 1 / (1 + np.exp(-np.clip(margin, -30, 30)))})

    return docs.mapInPandas(scores, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by the CRC-32 of the id: never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1
