"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

Patterns find mail addresses, IP addresses, card and phone numbers. Other writings of the same data,
such as a phone number without its country code, match no pattern. They become nodes of a random field, together with the
matches: neighbours are linked in a chain, and each token is also linked to the last one that
repeats or resembles it and to a match that does, however far away. Loopy message passing then lets sure findings name unsure
ones, so that one piece of data has one label throughout a document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind spares a long run of digits from being tried again at each of them.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: Writings that may be personal data: numbers with separators, and user names with a digit.
CANDIDATE = re.compile(r"(?<![^\s(\[\"'<,;:])\(?[0-9][0-9().\x20/-]{5,}[0-9]|(?<![^\s(\[\"'<,;:])[A-Za-z][A-Za-z_-]*[.][0-9]+(?![\w.@])")
#: A run of characters that a user name may have. Dots and hyphens at its ends belong to the sentence.
USER = re.compile(r"(?<![\w@.%+-])[A-Za-z0-9._%+-]++(?![\w@])")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end, 0
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of all pattern matches, by start and then kind."""
    found = list(_emails(text))
    if DIGIT.search(text):
        found += [(*m.span(), 1) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for pattern, kind, least, most in ((CARD, 2, 12, 19), (PHONE, 3, 9, 15)):
            for m in pattern.finditer(text):
                digits = NOT_DIGIT.sub("", m[0])
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((*m.span(), kind))
    return sorted((s for s in found), key=lambda s: (s[0], s[2]))


@dataclass
class Nodes:
    """The tokens of one document's random field: spans, known kinds (-1: open), features and links."""

    spans: list[Span]
    features: np.ndarray
    links: np.ndarray  # first node, second node, 0 for neighbours or 1 for a repeat


FEATURES = 24


def _features(text: str, start: int, end: int) -> np.ndarray:
    token, out = text[start:end], np.zeros(FEATURES)
    digits = len(NOT_DIGIT.sub("", token))
    out[0] = 1
    out[1 + int(np.searchsorted([5, 7, 9, 12, 13, 16, 17, 20], digits, side="right"))] = 1
    for i, mark in enumerate("@.-( "):
        out[10 + i] = mark in token
    out[15] = token.count(".") == 3
    out[16] = any(c.isalpha() for c in token)
    before = text[max(0, start - 24):start].lower().split()
    for i, words in enumerate((("mail", "email", "e-mail", "contact"), ("ip", "host", "address", "server"), ("card", "visa", "payment"), ("phone", "tel", "call", "fax", "mobile"), ("version", "no", "page", "id", "isbn"))):
        out[17 + i] = any(w.strip(".:,(") in words for w in before[-2:])
    return out


def _resembles(text: str, start: int, end: int) -> list[str]:
    """Keys that different writings of the same data share."""
    token = text[start:end].lower()
    digits = NOT_DIGIT.sub("", token)
    name = token.partition("@")[0].strip(".-")
    keys = [digits, digits[-10:]] if len(digits) >= 7 else []
    return [*dict.fromkeys(keys + ([name] if any(c.isalpha() for c in name) else []))]


def _candidates(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Writings that may be personal data: by their form, or as the user name of an address in the text."""
    if DIGIT.search(text):
        yield from (m.span() for m in CANDIDATE.finditer(text))
    names = {text[s:e].partition("@")[0].strip(".-").lower() for s, e, k in known if k == 0} - {""}
    for m in USER.finditer(text) if names else ():
        name = m[0].strip(".-")
        if name.lower() in names:
            start = m.start() + m[0].index(name)
            yield start, start + len(name)


def document_nodes(text: str, known: list[Span]) -> Nodes:
    """The field of a document: its pattern matches and the other candidates.

    Links go to the next node, to the last one with an equal key, and from other candidates to the first
    match with an equal key, so they grow with the nodes.
    """
    spans, last, i = list(known), -1, 0
    for start, end in sorted(set(_candidates(text, known))):
        while i < len(known) and known[i][0] < end:
            last, i = max(last, known[i][1]), i + 1
        if start >= last:
            spans.append((start, end, -1))
            last = end
    spans.sort()
    keys = [_resembles(text, s, e) for s, e, _ in spans]
    matched: dict[str, int] = {}
    for j, (_, _, kind) in enumerate(spans):
        for key in keys[j] if kind >= 0 else ():
            matched.setdefault(key, j)
    seen: dict[str, int] = {}
    links = [(j, j + 1, 0) for j in range(len(spans) - 1) if spans[j + 1][0] - spans[j][1] < 80]
    for j, (_, _, kind) in enumerate(spans):
        for key in keys[j]:
            if key in seen and seen[key] != j:
                links.append((seen[key], j, 1))
            if kind < 0 and key in matched:
                links.append((min(j, matched[key]), max(j, matched[key]), 1))
            seen[key] = j
    return Nodes(spans, np.array([_features(text, s, e) for s, e, _ in spans]).reshape(-1, FEATURES), np.array(sorted(set(links)), np.int64).reshape(-1, 3))


@dataclass
class RandomField:
    """Weights of features per label, and potentials of label pairs for neighbours and repeats."""

    node: np.ndarray
    pair: np.ndarray

    def marginals(self, nodes: Nodes, known: np.ndarray, change: float = 1e-4) -> np.ndarray:
        """Label probabilities by loopy message passing; labels in ``known`` (or -1) are held fixed.

        Rounds go on until no message moves by over ``change``. From the hundredth on, messages move less and
        less, so that those which would swing for ever settle too.
        """
        own = nodes.features @ self.node
        own[known >= 0] = -1e9
        own[known >= 0, known[known >= 0]] = 0
        if len(nodes.links):
            a, b, kind = nodes.links.T
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            pair = np.concatenate([self.pair[kind], self.pair[kind].transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(a))
            sent = np.zeros((len(source), NONE + 1))
            moved, step = np.inf, 0
            while moved > change:
                step += 1
                belief = own.copy()
                np.add.at(belief, target, sent)
                out = (belief[source] - sent[back])[:, :, None] + pair
                top = out.max(axis=1)
                new = top + np.log(np.exp(out - top[:, None]).sum(axis=1))
                move = 0.5 * min(1, 0.99 ** (step - 100)) * (new - new.max(axis=1, keepdims=True) - sent)
                sent, moved = sent + move, np.abs(move).max()
            np.add.at(own, target, sent)
        odds = np.exp(own - own.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_random_field(fields: list[Nodes], steps: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> RandomField:
    """Fit by pseudo-likelihood: each label given its features and its neighbours' labels.

    Pattern matches have their kind as label, other candidates none. Candidates that repeat a match may
    be either, so nothing is learned from them. In half of the cases the features of a match are
    hidden, so that its links must explain it.
    """
    model = RandomField(np.zeros((FEATURES, NONE + 1)), np.stack([np.zeros((NONE + 1,) * 2), 2 * np.eye(NONE + 1)]))
    fields = [f for f in fields if f.spans]
    if not fields:
        model.node[0, NONE] = 2
        return model
    labels = np.concatenate([[NONE if k < 0 else k for *_, k in f.spans] for f in fields]).astype(np.int64)
    features = np.concatenate([f.features for f in fields])
    offsets = np.cumsum([0] + [len(f.spans) for f in fields])
    links = np.concatenate([f.links + [o, o, 0] for f, o in zip(fields, offsets)])
    a, b, kind = links.T
    unsure = (kind == 1) & ((labels[a] < NONE) != (labels[b] < NONE))
    sure = np.ones((len(labels), 1))
    sure[np.where(labels[a] < NONE, b, a)[unsure]] = 0
    a, b, kind = links[(sure[a, 0] > 0) & (sure[b, 0] > 0)].T
    hidden = np.random.default_rng(3).random(len(labels)) < 0.5
    features = np.where(hidden[:, None] & (labels < NONE)[:, None], np.eye(FEATURES)[0], features)
    true = np.eye(NONE + 1)[labels]
    for _ in range(steps):
        score = features @ model.node
        np.add.at(score, a, model.pair[kind, :, labels[b]])
        np.add.at(score, b, model.pair[kind, labels[a]])
        error = np.exp(score - score.max(axis=1, keepdims=True))
        error = sure * (error / error.sum(axis=1, keepdims=True) - true) / len(labels)
        pair = np.zeros_like(model.pair)
        np.add.at(pair, (kind, slice(None), labels[b]), error[a])
        np.add.at(pair, (kind, labels[a]), error[b])
        model.node -= rate * 10 * (features.T @ error + penalty * model.node)
        model.pair -= rate * 10 * (pair + penalty * model.pair)
    return model


def find_spans(text: str, model: RandomField, least: float = 0.6) -> tuple[list[Span], list[Span]]:
    """The pattern matches of a text, and all its spans with those that the field adds."""
    base = pattern_spans(text)
    if not base and not DIGIT.search(text):
        return base, base
    nodes = document_nodes(text, base)
    known = np.array([k for *_, k in nodes.spans], np.int64)
    if (known >= 0).all():
        return base, base
    likely = model.marginals(nodes, known)
    added = [(s, e, int(p.argmax())) for (s, e, k), p in zip(nodes.spans, likely) if k < 0 and p.argmax() < NONE and p.max() >= least]
    return base, sorted(base + added, key=lambda s: (s[0], s[2]))


def train_on_sample(docs: DataFrame, text: str = "text", sample: int = 20_000) -> RandomField:
    """Fit the field on about ``sample`` texts with digits or addresses (all, if fewer), chosen by a hash of the text."""
    texts = docs.select(F.col(text).alias("t")).where(F.col("t").rlike("[0-9@]"))
    share = min(1.0, sample / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64(F.lit("field"), "t"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [document_nodes(t, pattern_spans(t)) for t in batch.t]
            yield pd.DataFrame({"kinds": [np.array(m.spans, np.int64).tobytes() for m in made], "features": [m.features.tobytes() for m in made], "links": [m.links.tobytes() for m in made]})

    rows = sorted(map(tuple, chosen.mapInPandas(nodes, "kinds binary, features binary, links binary").collect()))
    return fit_random_field([Nodes(list(map(tuple, np.frombuffer(k, np.int64).reshape(-1, 3).tolist())), np.frombuffer(f).reshape(-1, FEATURES), np.frombuffer(x, np.int64).reshape(-1, 3)) for k, f, x in rows])


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in spans)


def personal_spans(text: Column, model: RandomField) -> Column:
    """A struct per text: the numbers of pattern matches per kind, their digest, and all spans.

    Positions count characters, from 0 to before the end. A null text is empty.
    """
    shared = SparkSession.active().sparkContext.broadcast((model.node, model.pair))

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def compute(texts: pd.Series) -> pd.DataFrame:
        field, rows = RandomField(*shared.value), []
        for t in texts:
            base, spans = find_spans(t or "", field)
            kinds = [k for *_, k in base]
            rows.append((*map(kinds.count, range(NONE)), hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
    return compute(text)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every whole document.

    One row per document: ``doc_id``, the numbers of pattern matches ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, ``base_sha256`` of these matches, and ``spans`` with all findings.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", personal_spans(F.col("text"), train_on_sample(docs)).alias("found")).select("doc_id", "found.*")
