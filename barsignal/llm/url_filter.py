"""Allow or block pages by URL: by rule where one fits, else by how the URL is written.

Two character language models, of accepted and of rejected URLs, score each URL by the
difference of their log-likelihoods per character. The models back off from four
characters to fewer where they saw little. The threshold is calibrated on URLs that the
models were not counted on.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignal.llm.toxicity import smoothed

#: Characters that the models tell apart; digits count as one, all others as another.
SYMBOLS = string.ascii_lowercase + "0./-_?=&#:%~+"
ALPHABET = len(SYMBOLS) + 2
ORDER = 4
#: One host in so many is kept from the counts, for calibration.
CALIBRATION_FOLDS = 5
SCORE_STEP = 0.01


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host, its A-Z in lower case, and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def by_rule(rules: Sequence[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits ``host`` and ``path``, else null."""
    host, path = F.col("host"), F.col("path")
    found = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r)))
             for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*found, F.lit(None).cast("string"))


def character_codes() -> np.ndarray:
    """The models' symbol for each byte."""
    codes = np.full(256, ALPHABET - 1, dtype=np.int64)
    for i, char in enumerate(SYMBOLS):
        codes[[ord(char), ord(char.upper())]] = i + 1
    codes[[ord(d) for d in string.digits]] = SYMBOLS.index("0") + 1
    codes[0] = 0
    return codes


def grams(url: str | None, codes: np.ndarray) -> np.ndarray:
    """Each character of a URL with those before it, as one number; the end counts too."""
    symbols = codes[np.frombuffer(b"\0" * (ORDER - 1) + (url or "").encode("utf-8", "replace") + b"\0", np.uint8)]
    found = symbols[:len(symbols) - ORDER + 1]
    for i in range(1, ORDER):
        found = found * ALPHABET + symbols[i:len(symbols) - ORDER + 1 + i]
    return found


def language_models(labelled: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of accepted to rejected for each gram; its size is fixed by the alphabet."""
    codes, cells = character_codes(), ALPHABET ** ORDER

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for accepted, urls in part.groupby("accepted")["url"]:
                gram, n = np.unique(np.concatenate([grams(u, codes) for u in urls]), return_counts=True)
                yield pd.DataFrame({"accepted": accepted, "gram": gram, "n": n})

    sums = (labelled.select("url", "accepted").mapInPandas(count, "accepted boolean, gram long, n long")
            .groupBy("accepted", "gram").agg(F.sum("n").alias("n")).toPandas())
    models = []
    for accepted in (True, False):
        own, total = sums[sums["accepted"] == accepted], np.zeros(cells, dtype=np.int64)
        total[own["gram"].to_numpy(dtype=np.int64)] = own["n"]
        models.append(smoothed(total.reshape((ALPHABET,) * ORDER)).ravel())
    return models[0] - models[1]


def scored(pages: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``pages`` with ``score``, the mean log-likelihood ratio of the URL's characters."""
    codes = character_codes()

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        return pd.Series([float(ratio[grams(u, codes)].mean()) for u in urls], dtype=float)

    return pages.withColumn("score", score("url"))


def threshold(labelled: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs, both weighing the same."""
    steps = labelled.groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    steps = steps.toPandas().sort_values("step")
    if not len(steps) or not steps["accepted"].sum() or not steps["rejected"].sum():
        return 0.0
    gain = (steps["rejected"] / steps["rejected"].sum() - steps["accepted"] / steps["accepted"].sum()).cumsum()
    best = np.flatnonzero(np.isclose(gain, gain.max()))[0]
    above = steps["step"].iloc[best + 1] if best + 1 < len(steps) else steps["step"].iloc[best] + 1
    return float((steps["step"].iloc[best] + 1 + above) / 2 * SCORE_STEP)


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The verdict on every page's URL; pages under a rule teach the models.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict``
    (``allow`` or ``block``) and ``score``. A null URL is an empty one. Where the rules
    accept or reject nothing, the models have nothing to go by and scores near 0 allow.
    """
    host, path = host_and_path()
    pages = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
             .withColumn("rule", by_rule(rules, lambda r: r.host + r.path))
             .withColumn("ruled", by_rule(rules, lambda r: r.verdict)))
    labelled = pages.filter("ruled is not null").withColumn("accepted", F.col("ruled") == "allow")
    calibration = F.pmod(F.xxhash64("host"), F.lit(CALIBRATION_FOLDS)) == 0
    ratio = language_models(labelled.filter(~calibration))
    least = threshold(scored(labelled.filter(calibration), ratio))
    by_model = F.when(F.col("score") >= least, "allow").otherwise("block")
    return scored(pages, ratio).select("page_id", "host", "path", "rule",
                                       F.coalesce("ruled", by_model).alias("verdict"), "score")
