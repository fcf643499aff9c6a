"""Labels the languages of texts, word by word.

The script of a word's letters narrows its languages to those written in that script.
Letter groups (three and five in a row, word ends included) then score each word for each
language, and a Viterbi pass with a price for every switch turns the word scores into spans,
so that a text of several languages gets a span for each.

Texts that are null or have no letter are ``und`` with score 0.  Without any labelled text to
learn from, every text is.  An empty table gives an empty result; repeated rows get the same
labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.tables import map_columns, read_table, utf8
from stockledger.llm.viterbi import viterbi

UNKNOWN = "und"
BUCKETS = 1 << 16
CHARS_AT_ONCE = 4_000_000
SWITCH_PRICE = 12.0
WRONG_SCRIPT = -50.0

# First code points of Unicode's letter ranges, with their scripts.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "other"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x13A0, "other"), (0x1780, "khmer"), (0x1800, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0xFF66, "kana"), (0xFFA0, "other"),
    (0x20000, "han"), (0x32000, "other"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: is it a letter, and its lower-case form."""
    letters, lower = np.zeros(0x110000, bool), np.arange(0x110000)
    for code in range(0x33480):
        char = chr(code)
        letters[code] = char.isalpha()
        if char.isupper() and len(small := char.lower()) == 1:
            lower[code] = ord(small)
    return letters, lower


@dataclass
class Words:
    """The words (runs of letters) of several texts that stand one behind the other."""

    starts: np.ndarray   # of each word, in the joined text
    ends: np.ndarray
    text: np.ndarray     # the number of each word's text
    offsets: np.ndarray  # where each text starts
    script: np.ndarray
    groups: np.ndarray   # two letter-group buckets for each place of the joined text


def find_words(texts: list[str]) -> Words:
    letters, lower = letter_tables()
    codes = [np.frombuffer((t + " ").encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
    offsets = np.cumsum([0, *map(len, codes)])
    joined = np.concatenate([np.zeros(4, np.uint32) + 32, *codes])
    inside = letters[joined]
    low = np.where(inside, lower[joined], 32).astype(np.uint64)
    edges = np.flatnonzero(np.diff(inside[3:].view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    mixed, groups = low.copy(), []
    for back in range(1, 5):
        mixed[back:] = mixed[back:] * np.uint64(0x9E3779B97F4A7C15) + low[:-back]
        if back in (2, 4):
            spread = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            groups.append((spread[4:] >> np.uint64(48)).astype(np.int64))
    script = SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, joined[4:][starts], "right") - 1]
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(starts, ends, text, offsets, script, np.stack(groups))


def portions(texts: list[str]):
    """Consecutive parts of ``texts``, with their first index, of bounded total length."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > CHARS_AT_ONCE:
            yield first, texts[first:i]
            first, held = i, 0
        held += len(text)
    if texts:
        yield first, texts[first:]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray   # by language, letter-group order and bucket
    scripts: np.ndarray  # by script and language: 0, or WRONG_SCRIPT

    def word_scores(self, words: Words) -> np.ndarray:
        """A row for each word; its letter groups end in it or right behind it."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)))
        result = self.scripts[words.script]
        for language, (short, long) in enumerate(self.scores):
            total = np.cumsum(short[words.groups[0]] + long[words.groups[1]], dtype=np.float64)
            result[:, language] += total[words.ends] - total[words.starts - 1] * (words.starts > 0)
        return result


def learn(docs: DataFrame, texts_per_language: int = 2000) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of about ``texts_per_language`` texts of each
    language, drawn at random; null when there is none."""
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    drawn = labelled.sampleBy(
        "lang", {k: min(1.0, texts_per_language / n) for k, n in counts.items()}, seed=5)

    def count(texts: list[str], langs: list[str]) -> dict:
        rows = []
        numbers = np.array([languages.index(lang) for lang in langs])
        groups = np.zeros((len(languages), 2, BUCKETS), np.int64)
        scripts = np.zeros((len(languages), len(SCRIPT_NAMES)), np.int64)
        for first, part in portions(texts):
            words = find_words(part)
            own = numbers[first + words.text]
            lengths = words.ends + 1 - words.starts
            places = np.repeat(words.ends + 1 - np.cumsum(lengths), lengths) + np.arange(
                lengths.sum())
            for order in (0, 1):
                np.add.at(groups, (np.repeat(own, lengths), order,
                                   words.groups[order, places]), 1)
            np.add.at(scripts, (own, words.script), 1)
        for kind, table in (("group", groups.reshape(len(languages), -1)), ("script", scripts)):
            lang, place = np.nonzero(table)
            rows.append((np.full(len(lang), kind), lang, place, table[lang, place]))
        return dict(zip(("kind", "lang", "place", "n"),
                        map(np.concatenate, zip(*rows, strict=True)), strict=True))

    sums = (map_columns(drawn, count, "kind string, lang int, place int, n long")
            .groupBy("kind", "lang", "place").agg(F.sum("n").alias("n")).toPandas())
    groups = np.zeros((len(languages), 2 * BUCKETS))
    scripts = np.zeros((len(languages), len(SCRIPT_NAMES)))
    for kind, table in (("group", groups), ("script", scripts)):
        part = sums[sums["kind"] == kind]
        table[part["lang"], part["place"]] = part["n"]
    if not groups.any():
        return None
    groups = groups.reshape(len(languages), 2, BUCKETS) + 0.1
    log = np.log(groups / groups.sum(axis=2, keepdims=True))
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    allowed = np.where(share.T >= 0.01, 0.0, WRONG_SCRIPT)
    allowed[(allowed < 0).all(axis=1)] = 0.0
    scores = (log - log.max(axis=0)).astype(np.float32)
    return LanguageModel(languages, scores, allowed)


def label_texts(texts: list[str], model: LanguageModel) -> list[tuple[str, float, list[dict]]]:
    """Each text's main language, the share of its letters in it, and its spans."""
    result = []
    count = len(model.languages)
    switch = -SWITCH_PRICE * (1 - np.eye(count))
    for _, part in portions(texts):
        words = find_words(part)
        sizes = np.bincount(words.text, minlength=len(part))
        labels = viterbi(model.word_scores(words), sizes[sizes > 0], switch)
        letters = np.zeros((len(part), count))
        np.add.at(letters, (words.text, labels), words.ends - words.starts)
        new = np.ones(len(labels), bool)
        new[1:] = (labels[1:] != labels[:-1]) | (words.text[1:] != words.text[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(labels)) - 1
        spans: list[list[dict]] = [[] for _ in part]
        for text, a, b, label in zip(
                words.text[first].tolist(),
                (words.starts[first] - words.offsets[words.text[first]]).tolist(),
                (words.ends[last] - words.offsets[words.text[first]]).tolist() if len(first)
                else [], labels[first].tolist(), strict=True):
            spans[text].append({"start": a, "end": b, "lang": model.languages[label]})
        for own, found in zip(letters, spans, strict=True):
            main = int(own.argmax())
            result.append((model.languages[main], float(own[main] / own.sum()), found)
                          if found else (UNKNOWN, 0.0, []))
    return result


def label_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per document its main language, the share of letters in it, and the language spans,
    whose ends are exclusive and count code points."""

    def label(ids: list, texts: list[str]) -> dict:
        found = label_texts(texts, model) if model else [(UNKNOWN, 0.0, [])] * len(texts)
        languages, scores, spans = zip(*found, strict=True)
        return {"doc_id": ids, "lang_pred": languages, "score": scores, "spans": spans}

    return map_columns(
        docs.select("doc_id", utf8()), label,
        "doc_id long, lang_pred string, score double, "
        "spans array<struct<start: long, end: long, lang: string>>")


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the four fifths that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn(docs.where(~held_out))
    return label_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
