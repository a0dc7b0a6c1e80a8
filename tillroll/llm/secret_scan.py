"""Secret scans: fixed patterns, and a conditional random field that adds to them.

The field tags every token of a line as beginning a secret, inside one, or
outside. It is trained here on a bounded sample of lines in which the fixed
patterns marked the secrets, and learns from the shapes of the tokens, the
words before and after, and the file; so it also finds a secret whose value
or separator the patterns do not know.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import fresh_name, map_texts
from tillroll.session import materialize

#: Kind, pattern, shortest match of its last group, in order of rank.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 12),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    ("hex", re.compile(r"([0-9a-f]{16,})"), 16),
)
#: Every match of the first pattern contains one of these.
_NAMES = ("password", "passwd", "secret", "token", "api")
LEARNED = "learned"
_RANK = {kind: i for i, (kind, _, _) in enumerate(PATTERNS)} | {LEARNED: len(PATTERNS)}

#: Lines that the field is trained on, at most: half with secrets, half without.
SAMPLE_LINES = 1_000
#: Longest line in the training sample, in tokens.
SAMPLE_TOKENS = 80
#: One text in so many gives its lines without secrets to the sample.
PLAIN_TEXTS = 16
REMEMBERED = 200_000

_TOKEN = re.compile(r"[\w+/.-]+|[^\w\s]")
_NAME = re.compile(r"password|passwd|secret|token|api_?key|credential|auth|pwd", re.IGNORECASE)
OUT, BEGIN, INSIDE = range(3)
_SHAPES, _LENGTHS, _VARIETY = 10, 8, 4
CODES = _SHAPES * _LENGTHS * _VARIETY * 2
FILES = 4


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, rank, kind, end) of the fixed patterns' matches; ``end`` is exclusive."""
    found, lowered = [], text.lower()
    for rank, (kind, pattern, least) in enumerate(PATTERNS):
        if kind == "assign" and not any(name in lowered for name in _NAMES):
            continue
        for m in pattern.finditer(text):
            if len(m[m.lastindex]) >= least:
                found.append((m.start(), rank, kind, m.end()))
    return sorted(found)


def token_code(token: str) -> int:
    """Shape, length, variety of characters and meaning of a token as one number."""
    n = len(token)
    if not token[0].isalnum() and n == 1:
        shape = 0 if token in "=:" else 1 if token in "\"'" else 2
    elif token.isalpha():
        shape = 3 if token.isupper() and n > 1 else 4 if token[1:].islower() or n == 1 else 5
    elif token.isdigit():
        shape = 6
    elif token.isalnum():
        shape = 7 if token.islower() else 8
    else:
        shape = 9
    length = min(n.bit_length() + (n >= 20) + (n >= 32), _LENGTHS) - 1
    variety = min(len(set(token)) // 5, _VARIETY - 1)
    return ((shape * _LENGTHS + length) * _VARIETY + variety) * 2 + bool(_NAME.search(token))


def file_code(text: str) -> int:
    """How much of a file is assignments: 0 for none."""
    signs = text.count("=") + text.count(":")
    return min((signs * 1000 // max(len(text), 1) + 4) // 5 if signs else 0, FILES - 1)


@dataclass(frozen=True)
class Field:
    """Scores of the three tags by token code, by neighbour and by file, and of steps between tags."""

    own: np.ndarray
    before: np.ndarray
    second_before: np.ndarray
    after: np.ndarray
    file: np.ndarray
    step: np.ndarray

    def scores(self, codes: np.ndarray, file: int) -> np.ndarray:
        """(tokens, 3): the score of each tag, without the steps."""
        near = _context(codes)
        found = self.own[codes] + self.file[file]
        found[1:] += self.before[near[:-1]]
        found[2:] += self.second_before[near[:-2]]
        found[:-1] += self.after[near[1:]]
        return found

    def may_hold(self, codes: np.ndarray, file: int) -> np.ndarray:
        """Tokens that could be part of a secret.

        Any path through a secret gains no more on a token than the advantage
        here, which counts a neighbour only where it helps, as lines may end
        between. Where no token has any, the best path stays outside.
        """
        near = _context(codes)
        lead = lambda part: (part[:, 1:] - part[:, :1]).max(axis=1)
        steps = self.step[np.isfinite(self.step)]
        found = lead(self.own)[codes] + lead(self.file)[file] + 2 * max(0.0, float(steps.max() - self.step[OUT, OUT]))
        found[1:] += np.maximum(lead(self.before), 0)[near[:-1]]
        found[2:] += np.maximum(lead(self.second_before), 0)[near[:-2]]
        found[:-1] += np.maximum(lead(self.after), 0)[near[1:]]
        return found > 0


def _context(codes: np.ndarray) -> np.ndarray:
    return codes // (_LENGTHS * _VARIETY * 2) * 2 + codes % 2


def decode(scores: np.ndarray, step: np.ndarray) -> list[int]:
    """The best sequence of tags (Viterbi). A line cannot start inside a secret."""
    best = scores[0].copy()
    best[INSIDE] = -np.inf
    back = []
    for now in scores[1:]:
        through = best[:, None] + step
        back.append(through.argmax(axis=0))
        best = through.max(axis=0) + now
    tags = [int(best.argmax())]
    for previous in reversed(back):
        tags.append(int(previous[tags[-1]]))
    return tags[::-1]


def train(lines: list[tuple[np.ndarray, np.ndarray, int]], turns: int = 60, rate: float = 0.3,
          ridge: float = 1e-3) -> Field:
    """Fit by the gradient of the log-likelihood over lines of (codes, tags, file)."""
    step = np.zeros((3, 3))
    step[OUT, INSIDE] = -np.inf
    sizes = {"own": CODES, "before": _SHAPES * 2, "second_before": _SHAPES * 2, "after": _SHAPES * 2, "file": FILES}
    weights = {name: np.zeros((size, 3)) for name, size in sizes.items()}
    weights["own"][:, OUT] = 1.0
    if not any(tags.any() for _, tags, _ in lines):
        return Field(**weights, step=step)
    n, width = len(lines), max(len(codes) for codes, _, _ in lines)
    codes, tags, live = np.zeros((n, width), np.int64), np.zeros((n, width), np.int64), np.zeros((n, width), bool)
    for i, (c, t, _) in enumerate(lines):
        codes[i, :len(c)], tags[i, :len(c)], live[i, :len(c)] = c, t, True
    files, near = np.array([file for _, _, file in lines]), _context(codes)
    truth = np.eye(3)[tags]
    steps = np.zeros((3, 3))
    np.add.at(steps, (tags[:, :-1][live[:, 1:]], tags[:, 1:][live[:, 1:]]), 1)
    places = {"own": (slice(0, None), codes), "before": (slice(1, None), near[:, :-1]),
              "second_before": (slice(2, None), near[:, :-2]), "after": (slice(0, -1), near[:, 1:]),
              "file": (slice(0, None), np.repeat(files[:, None], width, axis=1))}
    used = {name: live[:, 1:] if name == "after" else live[:, where] for name, (where, _) in places.items()}
    moments: dict[str, np.ndarray] = {}

    def climb(name: str, value: np.ndarray, slope: np.ndarray) -> np.ndarray:
        moments[name] = moments.get(name, 1e-8) + slope ** 2
        return value + rate * slope / np.sqrt(moments[name])

    for _ in range(turns):
        scores = np.zeros((n, width, 3))
        for name, (where, index) in places.items():
            scores[:, where] += weights[name][index] * used[name][..., None]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + [0, 0, -np.inf]
        for k in range(1, width):
            moved = np.logaddexp.reduce(ahead[:, k - 1, :, None] + step, axis=1) + scores[:, k]
            ahead[:, k] = np.where(live[:, k, None], moved, ahead[:, k - 1])
        for k in range(width - 2, -1, -1):
            moved = np.logaddexp.reduce(step + (scores[:, k + 1] + behind[:, k + 1])[:, None, :], axis=2)
            behind[:, k] = np.where(live[:, k + 1, None], moved, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead + behind - total[:, None, None]) * live[..., None]
        error = truth * live[..., None] - chance
        pairs = np.exp(ahead[:, :-1, :, None] + step + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
                       - total[:, None, None, None]) * live[:, 1:, None, None]
        slope = (steps - pairs.sum(axis=(0, 1))) / n - ridge * np.where(np.isfinite(step), step, 0)
        for name, (where, index) in places.items():
            gradient = np.zeros_like(weights[name])
            np.add.at(gradient, index[used[name]], error[:, where][used[name]])
            weights[name] = climb(name, weights[name], gradient / n - ridge * weights[name])
        step = np.where(np.isfinite(step), climb("step", np.where(np.isfinite(step), step, 0), slope), -np.inf)
    return Field(**weights, step=step)


def _tagged_lines(text: str) -> list[str]:
    """Training lines of a text as "file;codes;tags", tagged by the fixed patterns.

    Every text gives its lines with secrets; those without come from one text
    in ``PLAIN_TEXTS``, chosen by a hash.
    """
    spans, plain = base_spans(text), zlib.crc32(text.encode()) % PLAIN_TEXTS == 0
    if not spans and not plain:
        return []
    secret = np.zeros(len(text) + 1, dtype=bool)
    for start, _, kind, end in spans:
        value = next(p for k, p, _ in PATTERNS if k == kind).match(text, start)
        secret[value.start(value.lastindex):end] = True
    found, at, file = [], 0, file_code(text)
    for line in text.split("\n"):
        wanted = plain or secret[at:at + len(line)].any()
        tokens = list(_TOKEN.finditer(line))[:SAMPLE_TOKENS + 1] if wanted else []
        if 0 < len(tokens) <= SAMPLE_TOKENS:
            inside = [bool(secret[at + m.start()]) for m in tokens]
            tags = [0 if not now else 2 if before else 1 for before, now in zip([False, *inside], inside)]
            found.append(f"{file};{' '.join(str(token_code(m[0])) for m in tokens)};{' '.join(map(str, tags))}")
        at += len(line) + 1
    return found


def fit_field(documents: DataFrame, text: str = "text", sample_lines: int = SAMPLE_LINES) -> Field:
    """Train on at most ``sample_lines`` lines of ``documents``, the same ones each time."""
    def prepare():
        return lambda texts: [(_tagged_lines(data.decode()),) for data in texts]

    lines = materialize(map_texts(documents, text, prepare, [("lines", "array<string>")])
                        .select(F.explode("lines").alias("line")), "lines")
    halves = [lines.where(F.substring_index("line", ";", -1).contains("1") == secret)
              .orderBy(F.xxhash64("line"), "line").limit(sample_lines // 2).collect() for secret in (True, False)]
    parts = [row["line"].split(";") for half in halves for row in half]
    return train([(np.array(codes.split(), np.int64), np.array(tags.split(), np.int64), int(file))
                  for file, codes, tags in parts])


class Scanner:
    """Finds the secrets of texts by the fixed patterns and a trained field."""

    def __init__(self, field: Field):
        self.field = field
        self.known: dict[str, int] = {}

    def learned_spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of the secrets that the field tags, line by line.

        Lines in which no token can be anything but outside are not decoded.
        """
        tokens = _TOKEN.findall(text)
        if not tokens:
            return []
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for token in set(tokens).difference(self.known):
            self.known[token] = token_code(token)
        codes = np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))
        file = file_code(text)
        likely = self.field.may_hold(codes, file)
        if not likely.any():
            return []
        found, at, seen = [], 0, 0
        for line in text.split("\n"):
            marks = list(_TOKEN.finditer(line))
            if likely[seen:seen + len(marks)].any():
                tags = decode(self.field.scores(codes[seen:seen + len(marks)], file), self.field.step)
                for mark, tag in zip(marks, tags):
                    if tag == BEGIN:
                        found.append((at + mark.start(), at + mark.end()))
                    elif tag == INSIDE:
                        found[-1] = (found[-1][0], at + mark.end())
            at += len(line) + 1
            seen += len(marks)
        return found

    def scan(self, text: str) -> list[tuple[int, int, str, int]]:
        """All spans by start and kind; learned ones only where they reach beyond the fixed patterns' matches."""
        base = base_spans(text)
        spans = list(base)
        for start, end in self.learned_spans(text):
            at = start
            for s, _, _, e in base:
                if s <= at:
                    at = max(at, e)
            if at < end:
                spans.append((start, _RANK[LEARNED], LEARNED, end))
        return sorted(spans)


def _listed(spans: list[tuple[int, int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def scan_secrets(documents: DataFrame, field: Field, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, matches per fixed pattern, their digest, and all spans.

    Spans are kind:start:end in code points. Null and empty texts have none.
    """
    def prepare():
        scanner = Scanner(field)

        def scan(texts: list[bytes]) -> list[tuple]:
            found = []
            for data in texts:
                spans = scanner.scan(data.decode())
                base = [span for span in spans if span[2] != LEARNED]
                found.append((*(sum(span[2] == kind for span in base) for kind, _, _ in PATTERNS),
                              hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            return found
        return scan

    return map_texts(documents, text, prepare, [
        *((f"n_{kind}", "bigint") for kind, _, _ in PATTERNS), ("base_sha256", "string"), ("spans", "string")], keep=keep)


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in the text replaced by ``mask``; n_chars follows the text."""
    field = fit_field(documents)

    def prepare():
        scanner = Scanner(field)

        def clean(texts: list[bytes]) -> list[tuple]:
            found = []
            for data in texts:
                text, parts, at = data.decode(), [], 0
                for start, _, _, end in scanner.scan(text):
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                found.append(("".join([*parts, text[at:]]),))
            return found
        return clean

    others = [c for c in documents.columns if c != "n_chars"]
    masked = fresh_name(documents, "masked")
    rows = map_texts(documents, "text", prepare, [(masked, "string")], keep=others)
    rows = rows.withColumn("text", F.when(F.col("text").isNotNull(), F.col(masked)))
    return rows.withColumn("n_chars", F.length("text").cast("bigint")).select(documents.columns)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document of ``documents``."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return scan_secrets(documents, fit_field(documents))
