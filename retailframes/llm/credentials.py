"""Secrets in texts: known patterns, and a conditional random field for those that no pattern names."""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from bisect import bisect_left
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.llm.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

# Tokens that may belong to a secret: long runs without white space or quotes that hold a digit, and any token that
# follows an assignment sign or stands near a word for credentials.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.@:%~$!-]{12,}")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"""[^\s"'`]+""")
ASSIGNED = re.compile(r"""[=:]>?[\s"'`]{0,4}(?=[^\s"'`])""")
CREDENTIAL = re.compile(r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|bearer|credential|auth|authorization|login|pin
                            |(?:api|access|private|signing|ssh)[\x20_-]?key)s?(?![a-z])""", re.IGNORECASE | re.VERBOSE)
NEAR = 24  # characters between a token and a word for credentials
OPENING, CLOSING = "([{<=:,;", ".,:;!?)]}>"
WORD = re.compile(r"\w+|[^\w\s]")
CONTEXT = 48
OUTSIDE, BEGIN, INSIDE = range(3)
DIMENSIONS = 1 << 13


def base_spans(value: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the pattern matches, leftmost and non-overlapping within each kind."""
    return ([(m.start(), m.end(), "assign") for m in ASSIGN.finditer(value) if m.end(2) - m.start(2) >= 6]
            + [(m.start(), m.end(), "access") for m in ACCESS.finditer(value)]
            + [(m.start(), m.end(), "hex") for m in HEX.finditer(value)])


def candidates(value: str) -> list[tuple[int, int]]:
    """Where tokens stand that may belong to a secret, without closing punctuation."""
    found = [(m.start(), m.start() + len(m[0].rstrip(".:!"))) for m in CANDIDATE.finditer(value) if DIGIT.search(m[0])]
    names = [m.span() for m in CREDENTIAL.finditer(value)]
    starts = {m.end() for m in ASSIGNED.finditer(value)}
    for start, end in names:
        starts.update(m.start() for m in TOKEN.finditer(value, max(0, start - NEAR), start)
                      if not m.start() or not TOKEN.match(value[m.start() - 1]))
        starts.update(m.start() for m in TOKEN.finditer(value, end, end + NEAR))
    taken, near = without_overlaps(found + names), []
    for start in starts:
        token = TOKEN.match(value, start)[0]
        start, end = start + len(token) - len(token.lstrip(OPENING)), start + len(token.rstrip(CLOSING))
        before = bisect_left(taken, (end, 0))
        if start < end and not (before and taken[before - 1][1] > start):
            near.append((start, end))
    return without_overlaps(found + near)


def without_overlaps(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans by start, without those that begin inside an earlier one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not out or start >= out[-1][1]:
            out.append((start, end))
    return out


def token_features(value: str, start: int, end: int, file_features: tuple[str, ...]) -> list[int]:
    """Hashed features of one token: its shape, the words around it and what is known of the whole text."""
    token = value[start:end]
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "9", token))))
    counts = Counter(token)
    entropy = -sum(c / len(token) * math.log2(c / len(token)) for c in counts.values())
    kinds = "".join(k for k, chars in (("a", string.ascii_lowercase), ("A", string.ascii_uppercase),
                                       ("9", string.digits)) if not counts.keys().isdisjoint(chars))
    marks = "".join(sorted(c for c in counts if not c.isalnum()))
    before = WORD.findall(value[max(0, start - CONTEXT):start].lower())[-4:]
    after = WORD.findall(value[end:end + CONTEXT].lower())[:1]
    names = [f"shape={shape[:12]}", f"kinds={kinds}", f"marks={marks}", f"kinds+marks={kinds}{marks}",
             f"entropy={round(2 * entropy)}", f"length={min(len(token) // 4, 16)}", f"start={token[:3]}",
             f"kinds+entropy={kinds}{round(entropy)}", f"after={''.join(after)}", *file_features]
    names += [f"before={w}" for w in before] + [f"last={w}" for w in before[-1:]]
    names += ["pad"] * (18 - len(names))
    return [zlib.crc32(n.encode()) % DIMENSIONS for n in names[:18]]


def runs(value: str, spans: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Candidates grouped where no word stands between them; all other tokens are outside and part the chain."""
    out: list[list[tuple[int, int]]] = []
    for start, end in spans:
        if out and not re.search(r"\w", value[out[-1][-1][1]:start]):
            out[-1].append((start, end))
        else:
            out.append([(start, end)])
    return out


def describe(value: str, spans: list[tuple[int, int]]) -> tuple[str, ...]:
    """Features of the whole text."""
    return (f"file:settings={min(3, value.count('=') * 200 // (len(value) + 1))}", f"file:candidates={min(4, len(spans))}")


class Tagger:
    """A linear-chain conditional random field over candidate tokens with the tags outside, begin and inside."""

    def __init__(self) -> None:
        self.emit = np.zeros((DIMENSIONS, 3))
        self.move = np.zeros((3, 3))
        self.move[OUTSIDE, INSIDE] = -50.0  # a secret starts with its first token

    def decode(self, features: list[list[int]]) -> list[int]:
        """The most likely tags of a run (Viterbi); the tokens around the run are outside."""
        scores = self.emit[np.asarray(features)].sum(axis=1)
        best, back = self.move[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + self.move
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int((best + self.move[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def fit(self, features: np.ndarray, tags: np.ndarray, lengths: np.ndarray, steps: int = 150,
            rate: float = 0.1, decay: float = 1e-3) -> None:
        """Maximise the conditional likelihood of runs padded to one length: ``features`` [run, token, feature]."""
        n, longest = tags.shape
        mask = np.arange(longest)[None] < lengths[:, None]
        row = np.arange(n)
        moments = [np.zeros_like(self.emit), np.zeros_like(self.emit), np.zeros((3, 3)), np.zeros((3, 3))]
        truth = np.eye(3)[tags] * mask[..., None]
        previous = np.concatenate([np.zeros((n, 1), int), tags[:, :-1]], axis=1)
        seen = np.zeros((3, 3))
        np.add.at(seen, (previous[mask], tags[mask]), 1)
        np.add.at(seen, (tags[row, lengths - 1], OUTSIDE), 1)
        for step in range(1, steps + 1):
            scores = self.emit[features].sum(axis=2)
            ahead = np.zeros((n, longest, 3))
            ahead[:, 0] = self.move[OUTSIDE] + scores[:, 0]
            for t in range(1, longest):
                ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + self.move, 1) + scores[:, t]
            behind = np.broadcast_to(self.move[:, OUTSIDE], (n, longest, 3)).copy()
            for t in range(longest - 2, -1, -1):
                onward = _logsum(self.move + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
                behind[:, t] = np.where(mask[:, t + 1, None], onward, behind[:, t])
            total = _logsum(ahead[row, lengths - 1] + self.move[:, OUTSIDE], 1)
            share = np.exp(ahead + behind - total[:, None, None]) * mask[..., None]
            pairs = np.exp(ahead[:, :-1, :, None] + self.move + (scores + behind)[:, 1:, None] - total[:, None, None, None])
            expected = (pairs * mask[:, 1:, None, None]).sum((0, 1))
            expected[OUTSIDE] += share[:, 0].sum(0)
            expected[:, OUTSIDE] += share[row, lengths - 1].sum(0)
            slope = np.zeros_like(self.emit)
            np.add.at(slope, features, np.broadcast_to((truth - share)[:, :, None], (*features.shape, 3)))
            for k, (weights, g) in enumerate(((self.emit, slope / n - decay * self.emit),
                                              (self.move, (seen - expected) / n))):
                g = np.where(weights > -40, g, 0.0)
                moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * g
                moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * g * g
                weights += rate * (moments[2 * k] / (1 - 0.9 ** step)) / (
                    np.sqrt(moments[2 * k + 1] / (1 - 0.99 ** step)) + 1e-8)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def training_texts(rows: int, seed: int) -> list[tuple[str, list[tuple[int, int]]]]:
    """Made-up lines with the places of their secrets, written by rule from random characters.

    Half of them hold a credential in a setting, a header, an address or plain
    prose, some in two parts, some short or of letters only.  The others hold
    what looks alike but is public: mail and network addresses, card-like
    numbers, dates, versions, links and record numbers, and plain words beside
    an assignment sign or a word for credentials.
    """
    rng = random.Random(seed)
    some = lambda chars, low, high: "".join(rng.choices(chars, k=rng.randint(low, high)))
    lower, mixed, digits = string.ascii_lowercase, string.ascii_letters + string.digits, string.digits
    prose = lambda: " ".join(some(lower, 1, 10) for _ in range(rng.randint(0, 6)))
    secret = lambda: rng.choice([lambda: some(mixed, 20, 44), lambda: some(mixed + "+/", 28, 60) + "=",
                                 lambda: some(lower, 2, 4) + "_" + some(mixed, 24, 40),
                                 lambda: "-".join(some(mixed, 10, 16) for _ in range(3)),
                                 lambda: ".".join(some(mixed + "_", 16, 30) for _ in range(3)),
                                 lambda: some("0123456789ABCDEF", 32, 64)])()
    public = lambda: rng.choice([lambda: f"{some(lower, 4, 9)}.{some(digits, 1, 3)}@{some(lower, 4, 8)}{some(digits, 0, 2)}.{some(lower, 4, 8)}.com",
                                 lambda: ".".join(str(rng.randint(10, 255)) for _ in range(4)),
                                 lambda: some(digits, 12, 19), lambda: f"20{some(digits, 2, 2)}-0{some('123456789', 1, 1)}-1{some(digits, 1, 1)}T{some('01', 2, 2)}:30:00",
                                 lambda: f"https://www.{some(lower, 5, 9)}.org/{some(lower, 3, 8)}/{some(digits, 2, 6)}",
                                 lambda: f"{some(lower, 6, 12)}-{some(digits, 1, 2)}.{some(digits, 1, 2)}.{some(digits, 1, 1)}",
                                 lambda: f"{some(lower, 7, 14)}{some(digits, 1, 4)}", lambda: f"{some(digits, 3, 3)}-{some(digits, 3, 3)}-{some(digits, 4, 6)}",
                                 lambda: f"{some(lower, 8, 12)}_{some(lower, 3, 6)}_{some(digits, 1, 2)}"])()
    brief = lambda: rng.choice([lambda: some(string.ascii_uppercase, 1, 1) + some(lower, 3, 8) + some(digits, 1, 4) + some("!#$", 0, 1),
                                lambda: some(lower, 3, 8) + some(digits, 2, 4), lambda: some(mixed, 8, 12),
                                lambda: some(string.ascii_letters, 12, 40)])()
    named = ("pwd: ", "pwd = ", "passphrase: ", "password is ", "the password is ", "login: admin / ", "Bearer ", "pass: ",
             "Authorization: Bearer ", "credentials: ", "private key: ")
    common = """the a is not required must be wrong reset changed for your of and to in with please enter forgot see here
    valid missing expired true false none yes no open time price total name note list""".split()
    beside = lambda: rng.choice(("password ", "the password is ", "token ", "a secret ", "login: ", "note: ", "total = ",
                                 "password: ", "bearer of ", "auth ", "time: ", "name = ", "price: ", "pass "))
    plainly = lambda: " ".join(rng.choice([lambda: rng.choice(common), lambda: some(lower, 2, 9), lambda: some(lower, 2, 9).capitalize(),
                                           lambda: some(digits, 1, 4), lambda: f"{some(digits, 1, 2)}.{some(digits, 2, 2)}"])()
                               for _ in range(rng.randint(1, 5)))
    lead = ("key = ", "private_key: ", "auth: ", "credentials: ", "Authorization: Bearer ", "client_secret -> ", "pwd=",
            "access key ", "the password is ", "signature=", "", "")
    plain = ("write to ", "from ", "see ", "order ", "card ", "version ", "at ", "number: ", "id = ", "", "")
    out = []
    for i in range(rows):
        text = prose() + " "
        if i % 6 == 1:
            text += rng.choice(named)
            token = brief()
            out.append((f"{text}{token} {prose()}", [(len(text), len(text) + len(token))]))
            continue
        if i % 6 == 2:
            out.append((text + beside() + plainly() + " " + prose(), []))
            continue
        text += rng.choice(lead if i % 2 else plain)
        quote, spans = rng.choice(['"', "", ""]), []
        text += quote
        for part in range(1 + (rng.random() < 0.15)):
            text += " " * part
            token = secret() if i % 2 else public()
            spans.append((len(text), len(text) + len(token)))
            text += token
        out.append((text + quote + " " + prose(), spans if i % 2 else []))
    return out


@lru_cache(maxsize=2)
def trained_tagger(rows: int = 4500, seed: int = 11) -> Tagger:
    """A tagger fitted on ``rows`` made-up lines; the same arguments give the same tagger anywhere."""
    longest, features, tags, lengths = 8, [], [], []
    for value, secrets in training_texts(rows, seed):
        found = candidates(value)
        for run in runs(value, found):
            known = [next((k for k, (a, b) in enumerate(secrets) if a < end and start < b), None)
                     for start, end in run[:longest]]
            tag = [OUTSIDE if k is None else INSIDE if i and known[i - 1] is not None else BEGIN
                   for i, k in enumerate(known)]
            rows_of = [token_features(value, *span, describe(value, found)) for span in run[:longest]]
            features.append(rows_of + [[0] * 18] * (longest - len(tag)))
            tags.append(tag + [0] * (longest - len(tag)))
            lengths.append(len(tag))
    tagger = Tagger()
    tagger.fit(np.asarray(features), np.asarray(tags), np.asarray(lengths))
    return tagger


def secret_spans(value: str | None, tagger: Tagger) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a whole text by start, then kind; places are code points."""
    if not value:
        return []
    spans = base_spans(value)
    found = candidates(value)
    about = describe(value, found) if found else ()
    for run in runs(value, found):
        tags = tagger.decode([token_features(value, *span, about) for span in run])
        tagged: list[tuple[int, int]] = []
        for (start, end), tag in zip(run, tags):
            if tag == BEGIN:
                tagged.append((start, end))
            elif tag == INSIDE:
                tagged[-1] = (tagged[-1][0], end)
        spans += [(a, b, "tagged") for a, b in tagged if not any(a < end and start < b for start, end, _ in spans)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(df: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``df`` with an array of (start, end, kind) for the secrets of each whole text.

    Kinds: ``assign`` (a named setting), ``access`` (an access key id), ``hex``
    (a long lower-case hexadecimal run) and ``tagged`` (found by the random
    field alone, never across another span).  A null text has none.  All rows
    and columns stay; a column already named ``into`` is replaced.
    """
    tagger = df.sparkSession.sparkContext.broadcast(trained_tagger())

    @F.pandas_udf("array<struct<start: bigint, end: bigint, kind: string>>")
    def spans(values: pd.Series) -> pd.Series:
        return values.map(lambda v: [{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(v, tagger.value)])

    return df.withColumn(into, spans(F.col(text).cast("string")))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: matches of each pattern, a digest of their places, and the places of all secrets."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
