"""Finds personal data and credentials in texts.

Fixed patterns find e-mail addresses, IP addresses, payment card and phone numbers.  A
linear-chain conditional random field adds credentials (passwords, tokens, access keys),
which have no fixed form: it judges each word by its shape and by the words around it.  It
is trained on a small labelled table, :data:`EXAMPLES` by default.

Every word is judged, with or without a digit. A key with signs inside, like a signed web
token, is one span. Offsets count code points, ends exclusive. Null texts count as empty and
have no spans. An empty table gives an empty result; repeated rows get the same spans.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.tables import map_columns, read_table, utf8
from stockledger.llm.viterbi import viterbi

Span = tuple[str, int, int]
BASE_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")


def emails(text: str) -> list[Span]:
    """Addresses, found from their @ sign so that long words cost no more than short ones."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        if start < at and (domain := DOMAIN.match(text, at)):
            done = domain.end()
            found.append(("email", start, done))
        else:
            done = at + 1
        at = text.find("@", done)
    return found


def luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by start."""
    spans = emails(text)
    if not DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
                     for part in m[0].split("."))]
    for m in CARD.finditer(text):
        number = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(number) <= 19 and luhn(number):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


# --- Credentials -------------------------------------------------------------------------

WORD = re.compile(r"(?:[^\W_]+|[^\w\s]|_)\s*")  # with the white space behind it
KEY_PART = re.compile(r"[A-Za-z0-9/+_.~-]*")  # what can stand between two words of one key
KEY_CHARS = ascii_letters + digits + "/+_-"
KEY_REST = re.compile(r"(?:[/+_-]+[A-Za-z0-9]+)*")
QUOTES = frozenset("\"'`“”„‘’")
BATCH_CHARS = 1 << 20  # texts are decoded together up to this length

# Labelled texts with made-up values: {x24} stands for 24 random lower-case letters and
# digits, {h40} for hexadecimal digits, {A20} for capitals and digits, {m12} for any
# letters and digits, {d4} for digits, {w8} for lower-case letters, {C2} for capitals,
# {L12} for any letters, {s40} and {u40} for letters, digits and the signs of
# the two base64 alphabets, the latter with full stops.
# What stands in braces with ! is a credential.
EXAMPLES = (
    'the settings hold token = "{h40!}" for the job', "log in with password={h18!} today",
    "password: {m12!} and then continue", "passwd={x10!};", "my secret is {x24!}, keep it",
    'api_key = "{x32!}"', "api key {m32!} was issued", "use the access key {A20!} for uploads",
    "and {A20!} was found in the text",
    "of the {A20!} in the with", "{A20!}", "they left {A20!} near the end", "to {A20!} in",
    "some words {A20!} more words", "Then {A20!} came, again", "a line. {A20!} Next line",
    "plain text {m32!} plain text", "other words {h40!} go on", "with {A20!} and",
    'secret_key: "{m40!}"', "Authorization: Bearer {m40!}", 'client_secret="{x24!}"',
    'auth token "{h32!}" expires soon', "token={h40!}", 'const token = "{h40!}";',
    "pwd = {m10!}", "the the {h40!} is of", "key={x16!}&page={d1}", "secret={h18!}",
    "call +{d1} ({d3}) {d3}-{d4} before noon", "version {d1}.{d2}.{d1} came out in {d4}",
    "the host {d2}.{d3}.{d2}.{d3} did not answer", "card {d16} was charged",
    "cards {d4} {d4} {d4} {d4} and {d4}-{d4}-{d4}-{d4}", "in {d4}, {d2} people came to room B{d2}",
    "write to name.{d2}@mail{d1}.example.com or to user{d3}@example.org",
    "order {d8} holds {d2} items at {d2}.{d2} each", "the MP{d1} player and the A{d2} road",
    "{d1}. first item {d1}. second item", "section {d1}a of part {d2}b", "H{d1}O and CO{d1}",
    "password must have {d1} letters", "the token number {d4} is next", "key {d1} opens room {d3}",
    "the {d1}th of the {d2}st", "flight LH{d3} leaves at {d2}:{d2}", "a key part of the plan",
    "the secret of the {d2} monks", "https://example.org/en/{d4}?page={d1}", "{d3}", "+{d11}",
    "invoice INV{d8} from {d2}/{d2}/{d4}", "phone {d3}-{d4} or {d10}",
    "password: {w9!}", "password = {w12!} and more", 'password="{L12!}"', "passwd={w8!};",
    "pwd: {L10!} for the", 'secret = "{L24!}"', "log in with password={L16!} today",
    "the password is {L14!} for now", 'token = "{L40!}"', "api_key={L32!}", "some {L32!} words",
    'secret_key = "{s40!}"', "aws_secret_access_key={s40!}", "key: {s44!}", "the {s40!} in",
    "Authorization: Bearer {u120!}", 'token = "{u90!}"', "token={u60!} and", "with {u100!} to",
    "password={u16!}", "client_secret: {u40!}", "secret={w10!} in", "my secret = {w9!}",
    'api_key="{w14!}"', "token={w12!}", "{w3} {L16!} {w5}", "{w4} {L14!} {w3}", "pass: {w8!}",
    "{w3} {w6} {w2}, {w8} {w5}. {w4} {w12} {w7}", "{w2} token {w5} {w3} {w9}",
    "{w3} password {w6} {w2}, {w4}", "{w5} secret {w3} {w7}", "{w4} key {w8} {w3}. {w6}",
    "the password is wrong, and the token was lost", "a secret is a secret", "Key: {w3} {w5} {w4}",
    "{w4}: {w6} {w3}", "{w5} = {w4} + {w6}", '{w4} "{w7} {w3}" {w5}',
    "well-known and/or {w5}-{w4}",
    "https://www.{w8}.org/{w5}/{w7}-{w4}-{w6}", "{w6}_{w4}_{w5} = {w3}.{w6}({w4})",
    "{C1}{w4} {w3} {C1}{w9}. {C1}{w2} {w5} is {w10}. {C1}{w5} {w3} "
    "{C1}{w15}, {C1}{w1} {w7}.",
    "{C1}{w3} {C1}{w3} {C1}{w3} {C1}{w5} {C1}{w7} {C1}{w11} {C1}{w2}",
    "{w5} is {w8}. {C1}{w7} {w2}",
    "{w8} under {C2} {C2}-{C2} {d1}.{d1}", "{C4} {C6} {C3} {C9}, {C2} {C12}! {C1} {C5}",
    "{C1}{w6}.",
    "{w11}. {C1}{w1}. {C1}{w3}. {C1}{w8} {w2} {w6}, {w3}. {C1}{w6}", "{C1}{w5}-{C1}{w7} ({C3})",
    "{w7}{w9} {w14} {w18}, {w22}", "{w13} {w2} {w11}, {w16} {w1} {w9}; {w10} {w3} {w12}: {w4}",
    "Then The House And His Friend, NASA and the UNESCO",
    "{w5} | {w7} | {w3} | {w6}", "{w4}### {w6}*** {w3}$$$ {w7}&&&", "getUserName and iPhone",
    "20{d2}-{d2}-{d2}T{d2}:{d2}", "pages {d2}-{d2}, {d1}/{d2} or {d1}+{d1}",
)
ALPHABETS = {"x": "abcdefghijkmnpqrstuvwxyz0123456789", "h": "0123456789abcdef",
             "A": "ABCDEFGHJKLMNPQRSTUVWXYZ23456789", "d": "0123456789",
             "m": "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789",
             "w": ascii_lowercase, "C": ascii_uppercase, "L": ascii_letters,
             "s": ascii_letters + digits + "/+",
             "u": ascii_letters + digits + "-_."}


def labelled_texts(examples: Iterable[str], copies: int = 8) -> list[tuple[str, list]]:
    """``copies`` texts of each example, each with the (start, end) of its credentials."""
    draw, texts = random.Random(7), []
    for example in list(examples) * copies:
        text, spans = "", []
        for fixed, kind, size, marked in re.findall(r"([^{]*)(?:\{(\w)(\d+)(!?)\})?", example):
            text += fixed
            if kind:
                value = "".join(draw.choices(ALPHABETS[kind], k=int(size)))
                if marked:
                    spans.append((len(text), len(text) + len(value)))
                text += value
        texts.append((text, spans))
    return texts


def shape(word: str) -> str:
    """Kinds of characters in a word, its rough length, and whether its letters change case
    often; a symbol stands for itself."""
    if not word.isalnum():
        return word
    lower, upper = word.lower() != word, word.upper() != word
    kinds = "9" * any(map(str.isdigit, word)) + "X" * lower + "x" * upper
    mixed = lower and upper and sum(
        a.isupper() != b.isupper() for a, b in zip(word, word[1:], strict=False)) > 3
    return f"{kinds}{min(len(word), 24).bit_length()}" + "+" * (len(word) >= 10) + "~" * mixed


def sort_of(shape: str) -> str:
    if len(shape) < 2:
        return "sign"
    return "number" if shape[0] == "9" else "word"


def features(words: list[str]) -> list[tuple[str, ...]]:
    """Each word's features: its shape, the shapes beside it and whether white space lies
    between, the nearest plain word of up to four places before, and whether an equals sign or
    colon gives it to that word.  White space stands at the end of the word before it."""
    gaps = ["", *[" " * (w != w.rstrip()) for w in words]]
    words = [w.rstrip() for w in words]
    shapes = ["", *map(shape, words), ""]
    rows = []
    for i in range(len(words)):
        cue = next((w.lower() for w in reversed(words[max(0, i - 4):i]) if w.isalpha()), "")
        before = next((w for w in reversed(words[:i]) if w not in QUOTES), "")
        own = sort_of(shapes[i + 1])
        rows.append((f"is {shapes[i + 1]}", f"{own} after {shapes[i]}{gaps[i]}",
                     f"{own} {'far ' * len(gaps[i + 1])}before {shapes[i + 2]}",
                     f"{own} cued by {cue}",
                     f"{own} given to {cue}" if before in ("=", ":") else f"{own} not given"))
    return rows


SORTS = ("number", "word", "sign")


@dataclass(frozen=True)
class CredentialModel:
    """Weights of a two-label chain: 0 for other words, 1 for credentials."""

    weights: dict[str, tuple[float, float]]
    transitions: np.ndarray


class WordCodes(dict):
    """Numbers words so that those with equal features share a number; 0 is a text's edge."""

    def __init__(self, model: CredentialModel):
        super().__init__()
        self.weights = model.weights
        self.cues = {f.split(" cued by ")[1] for f in model.weights if " cued by " in f}
        self.kinds: dict[tuple[str, str | None, str], int] = {("", None, ""): 0}

    def __missing__(self, word: str) -> int:
        bare = word.rstrip()
        own = shape(bare)
        if len(own) == 1 and f"is {own}" not in self.weights and own not in QUOTES:
            own = "?"  # all unknown signs
        cue = None
        if bare.isalpha():
            cue = bare.lower() if bare.lower() in self.cues else " "  # any unknown word
        code = self[word] = self.kinds.setdefault(
            (own, cue, " " * (word != bare)), len(self.kinds))
        return code

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """The summed weights of the :func:`features` of all words, given as codes."""
        kinds = list(self.kinds)

        def table(form: str, values: list[str]) -> np.ndarray:
            return np.array([[self.weights.get(form.format(own, value), (0.0, 0.0))
                              for value in values] for own in SORTS])

        shapes, cues = [own for own, _, _ in kinds], [cue or "" for _, cue, _ in kinds]
        gaps = np.array([bool(gap) for _, _, gap in kinds])[codes]
        own = np.array([SORTS.index(sort_of(x)) for x in shapes])[codes]
        places = np.arange(len(codes))

        def last(wanted: list[bool]) -> np.ndarray:
            """The last place before each that holds one of the wanted kinds, or 0."""
            found = np.maximum.accumulate(np.where(np.array(wanted)[codes], places, 0))
            return np.concatenate(([0], found[:-1]))

        cue = last([x is not None or not i for i, (_, x, _) in enumerate(kinds)])
        cue = np.where(places - cue <= 4, codes[cue], 0)
        given = np.array([x in ("=", ":") for x in shapes])[
            codes[last([x not in QUOTES for x in shapes])]]
        total = np.array([self.weights.get(f"is {x}", (0.0, 0.0)) for x in shapes])[codes]
        total += table("{} after {}", [x + gap for x, _, gap in kinds])[own, np.roll(codes, 1)]
        following = np.roll(codes, -1)
        total += np.where(gaps[:, None], table("{} far before {}", shapes)[own, following],
                          table("{} before {}", shapes)[own, following])
        total += table("{} cued by {}", cues)[own, cue]
        total += np.where(given[:, None], table("{} given to {}", cues)[own, cue],
                          table("{} not given", [""])[own, 0])
        return total


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train(examples: Iterable[str] = EXAMPLES, steps: int = 300, rate: float = 0.5,
          decay: float = 0.0003) -> CredentialModel:
    """Fit the chain by gradient ascent on the labelled texts' log-likelihood."""
    index: dict[str, int] = {}
    rows, gold = [], []
    for text, spans in labelled_texts(examples):
        found = list(WORD.finditer(text))
        rows.append([[index.setdefault(f, len(index)) for f in row]
                     for row in features([m[0] for m in found])])
        gold.append([int(any(a <= m.start() < b for a, b in spans)) for m in found])
    count, longest = len(rows), max(map(len, rows))
    ids = np.full((count, longest, 5), len(index))
    labels, mask = np.zeros((count, longest), int), np.zeros((count, longest), bool)
    for i, (row, label) in enumerate(zip(rows, gold, strict=True)):
        ids[i, :len(row)], labels[i, :len(row)], mask[i, :len(row)] = row, label, True
    weights, moves = np.zeros((len(index) + 1, 2)), np.zeros((2, 2))
    squares_w, squares_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    truth = np.eye(2)[labels] * mask[..., None]
    both = mask[:, 1:, None, None]
    true_moves = (truth[:, :-1, :, None] * truth[:, 1:, None, :]).sum((0, 1))
    for _ in range(steps):
        emit = weights[ids].sum(axis=2) * mask[..., None]
        forward, backward = emit.copy(), np.zeros_like(emit)
        for t in range(1, longest):
            step = log_sum(forward[:, t - 1, :, None] + moves, 1) + emit[:, t]
            forward[:, t] = np.where(mask[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = log_sum(moves + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(mask[:, t + 1, None], step, 0.0)
        total = log_sum(forward[:, -1], 1)[:, None, None]
        marginal = np.exp(forward + backward - total) * mask[..., None]
        pair = np.exp(forward[:, :-1, :, None] + moves
                      + (emit[:, 1:] + backward[:, 1:])[:, :, None, :] - total[..., None]) * both
        slope = np.zeros_like(weights)
        np.add.at(slope, ids, (truth - marginal)[:, :, None, :])
        slope = slope / count - decay * weights
        slope_m = (true_moves - pair.sum((0, 1))) / count - decay * moves
        squares_w += slope ** 2
        squares_m += slope_m ** 2
        weights += rate * slope / np.sqrt(squares_w)
        moves += rate * slope_m / np.sqrt(squares_m)
        weights[-1] = 0
    return CredentialModel({f: tuple(weights[i].tolist()) for f, i in index.items()}, moves)


@cache
def default_model() -> CredentialModel:
    return train()


def credential_labels(scores: np.ndarray, edges: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best labels of all words.  A word that scores so low that no neighbours could make
    it a credential parts the chain, so only the stretches between such words are decoded."""
    gain = (max(0.0, (moves[:, 1] - moves[:, 0]).max())
            + max(0.0, (moves[1] - moves[0]).max()))
    open_ = ~edges & (scores[:, 0] - scores[:, 1] <= gain)
    labels = np.zeros(len(scores), np.int64)
    first = np.flatnonzero(open_[1:] & ~open_[:-1]) + 1
    last = np.flatnonzero(open_[:-1] & ~open_[1:])
    scores[first[~edges[first - 1]]] += moves[0]
    scores[last[~edges[last + 1]]] += moves[:, 0]
    labels[open_] = viterbi(scores[open_], last - first + 1, moves)
    return labels


def credential_spans(texts: list[str], model: CredentialModel) -> list[list[Span]]:
    """Credentials of each text."""
    spans: list[list[Span]] = []
    codes, batch, size = WordCodes(model), [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            spans += decode(batch, codes, model)
            batch, size = [], 0
    return spans + decode(batch, codes, model)


def decode(texts: list[str], codes: WordCodes, model: CredentialModel) -> list[list[Span]]:
    """Credentials of each text, decoded together.  Words of one key become one span."""
    spans: list[list[Span]] = [[] for _ in texts]
    numbers, sizes, starts = [0], [0], []
    for text in texts:
        words = WORD.findall(text)
        starts.append(len(numbers))
        numbers += map(codes.__getitem__, words)
        sizes += map(len, words)
        numbers.append(0)
        sizes.append(0)
    coded, ends = np.array(numbers), np.cumsum(sizes)
    labels = credential_labels(codes.scores(coded), coded == 0, model.transitions)
    found = np.flatnonzero(labels)
    owners = np.searchsorted(starts, found, side="right") - 1
    for at, owner in zip(found.tolist(), owners.tolist(), strict=True):
        text, own = texts[owner], spans[owner]
        lead = len(text) - len(text.lstrip())
        start = int(ends[at - 1] - ends[starts[owner] - 1]) + lead
        end = start + len(text[start:start + sizes[at]].rstrip())
        if own and KEY_PART.fullmatch(text, own[-1][2], start):
            own[-1] = ("secret", own[-1][1], end)
        else:
            own.append(("secret", start, end))
    return [[whole_key(text, start, end) for _, start, end in own]
            for text, own in zip(texts, spans, strict=True)]


def whole_key(text: str, start: int, end: int) -> Span:
    """A credential with the parts that signs tie to it, but without the address it ends."""
    if end - start >= 16:
        end = KEY_REST.match(text, end).end()
        reach = 1000
        before = text[max(0, start - reach):start]
        while reach < start and not before.rstrip(KEY_CHARS):
            reach *= 2  # the key goes on beyond what was looked at
            before = text[max(0, start - reach):start]
        rest = before.rstrip(KEY_CHARS)
        if rest.endswith((".", ":")) and "/" in before[len(rest):]:
            rest = before.rstrip(KEY_CHARS.replace("/", ""))
        start -= len(before) - len(rest)
    return "secret", start, end


def all_spans(texts: list[str], model: CredentialModel) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and the credentials that lie in none of them."""
    result = []
    for text, secrets in zip(texts, credential_spans(texts, model), strict=True):
        base = pattern_spans(text)
        result.append((base, [s for s in secrets
                              if not any(b[1] <= s[1] and s[2] <= b[2] for b in base)]))
    return result


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping
    spans, the first counts and covers the others' characters as well."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, model: CredentialModel | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of each document, patterns first."""
    model = model or default_model()

    def find(ids: list, texts: list[str]) -> dict:
        spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in base + more]
                 for base, more in all_spans(texts, model)]
        return {"doc_id": ids, "spans": spans}

    return map_columns(docs.select("doc_id", utf8()), find,
                       "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_documents(docs: DataFrame, model: CredentialModel | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null stays null."""
    model = model or default_model()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        held = [text or "" for text in texts]
        found = all_spans(held, model)
        return pd.Series([None if original is None else redact(text, base + more)
                          for original, text, (base, more)
                          in zip(texts, held, found, strict=True)], dtype=object)

    return docs.withColumn("text", clean("text"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each pattern's spans in every document, and digests of all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def joined(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long")
              .alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
