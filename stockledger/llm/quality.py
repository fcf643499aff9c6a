"""Quality rules for documents, run as a short-circuit cascade.

Each rule looks at facts of a text that are computed only when a rule asks for
them.  A sample shows what a rule costs and how many texts it rejects; the rules
then run by rejections per second, and a text leaves the cascade at the first
rule that rejects it.  The order changes the time a run takes, never which texts
are kept.

Null texts count as empty.  An empty table gives an empty result.  Each row is
judged by itself, so repeated rows get the same verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.tables import map_columns, read_table, utf8

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Letters of scripts that don't put spaces between words: Thai, Lao, Burmese, Khmer, kana and
# Chinese characters.  Two of them count as a word.
UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
    "\U00020000-\U0003ffff]")


class TextFacts:
    """Counts of one text, each computed on first use."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def word_count(self) -> int:
        """Words in any script."""
        unspaced = 0 if self.text.isascii() else len(UNSPACED.findall(self.text))
        return len(self.words) + unspaced // 2

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        return words_in_repeated_windows(self.words)


def words_in_repeated_windows(words: list) -> int:
    """Words that lie in a three-word window which the text holds at least twice."""
    n = len(words)
    if n < 4:
        return 0
    first_seen: dict = {}
    ids = np.fromiter(map(first_seen.setdefault, words, range(n)), np.int64, n)
    pairs = ids[:-1] * n + ids[1:]
    if n > 2_000_000:  # the product of three ids would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
    windows = pairs[:-1] * n + ids[2:]
    order = np.argsort(windows, kind="stable")
    equal = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(n, bool)
    for starts in (order[1:][equal], order[:-1][equal]):
        for shift in range(3):
            repeated[starts + shift] = True
    return int(repeated.sum())


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` says whether a text with these facts must go."""

    name: str
    rejects: Callable[[TextFacts], bool]


BASE_RULES = (
    Rule("few_words", lambda t: len(t.words) < 50),
    Rule("repeated_windows", lambda t: 100 * t.repeated_words > 50 * len(t.words)),
)
RULES = (
    Rule("few_words", lambda t: len(t.words) < 50 and t.word_count < 50),
    BASE_RULES[1],
    Rule("symbols", lambda t: 10 * t.symbols > max(1, len(t.words))),
    Rule("duplicate_lines", lambda t: 2 * t.duplicate_lines > len(t.lines)),
    Rule("word_length", lambda t: t.word_chars > 20 * len(t.words)
         and t.word_chars > 20 * t.word_count),
)


def first_rejection(facts: TextFacts, rules: tuple[Rule, ...]) -> str | None:
    return next((rule.name for rule in rules if rule.rejects(facts)), None)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000,
                ) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on about ``sample_rows`` rows of ``docs``."""
    rows = docs.count()
    if not rows:
        return rules
    sample = docs.select(utf8()).sample(min(1.0, sample_rows / rows), seed=1)

    def measure(texts: list[str]) -> dict:
        spent, rejected = [0] * len(rules), [0] * len(rules)
        for text in texts:
            for i, rule in enumerate(rules):
                facts = TextFacts(text)
                start = time.perf_counter_ns()
                rejected[i] += rule.rejects(facts)
                spent[i] += time.perf_counter_ns() - start
        return {"rule": range(len(rules)), "spent": spent, "rejected": rejected}

    measured = (map_columns(sample, measure, "rule int, spent long, rejected long")
                .groupBy("rule").agg(F.sum("rejected") / F.greatest(F.sum("spent"), F.lit(1)))
                .collect())
    gain = {row[0]: row[1] for row in measured}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with all their columns."""
    ordered = order_rules(docs, rules)

    @F.pandas_udf("boolean")
    def passes(texts):
        return texts.map(lambda text: first_rejection(TextFacts(text or ""), ordered) is None)

    return docs.where(passes(utf8()))


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document, its counts, whether a base rule fails, and whether it is kept.

    ``rejected_by`` names the rule that ended the cascade, null for kept texts;
    where several rules reject a text, it is the one that runs first.
    """
    ordered = order_rules(docs, rules)

    def judge(ids: list, texts: list[str]) -> dict:
        facts = [TextFacts(text) for text in texts]
        rejected = [first_rejection(t, ordered) for t in facts]
        base = [first_rejection(t, BASE_RULES) is not None for t in facts]
        return {"doc_id": ids, "n_words": [len(t.words) for t in facts],
                "word_chars": [t.word_chars for t in facts],
                "n_symbols": [t.symbols for t in facts],
                "n_dup_lines": [t.duplicate_lines for t in facts],
                "n_repeat_words": [t.repeated_words for t in facts],
                "base_failed": base,
                "kept": [not b and r is None for b, r in zip(base, rejected, strict=True)],
                "rejected_by": rejected}

    return map_columns(
        docs.select("doc_id", utf8()), judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
