"""Personal data: strict formats, and boosted trees over candidate spans for what formats alone miss."""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.staging import fresh_dir, read_table

KINDS = ("email", "ip", "card", "phone", "secret")
FORMAT_KINDS = KINDS[:4]

Span = tuple[str, int, int]

_MAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: High-recall candidates for secrets: long unbroken runs.
_RUN = re.compile(r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{12,}")
_ASSIGNED = re.compile(
    r"(?:pass(?:word|wd|phrase|port)|pwd|token|secret|api[_-]?key|key|auth|ssn|iban|dob|birth|tax[\x20_-]?id)\w*[\x20\"']*[:=]+[\x20\"']*$", re.I
)
#: Names whose value is a secret even if it is a plain word.
_SURELY_ASSIGNED = re.compile(r"(?:pass(?:word|wd|phrase)|pwd|api[_-]?key)\w*[\x20\"']*[:=]+[\x20\"']*$", re.I)
_ASSIGNMENT = re.compile(r"[:=]++[\x20\"']*+")
_VALUE = re.compile(r"[^\s\"']+")
#: In a row of settings, a value ends where the next name begins.
_NEXT_NAME = re.compile(r"[&;,](?=[\w.-]++=)")
_LONGEST_LABELLED = 300
_LONGEST_QUOTED = 200
_KNOWN_SHAPE = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}")
_KNOWN_KEY = re.compile(rf"(?<![A-Za-z0-9])(?:{_KNOWN_SHAPE.pattern})(?![A-Za-z0-9])")
#: US social security numbers, and account numbers with their country, check digits and groups of four.
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_RUN_PART = re.compile(r"[A-Za-z0-9_+-]{12,}")
_CONTEXT_CHARS = 24

#: Candidates that the trees are fitted on; the threshold is set on those of all documents.
FIT_CANDIDATES = 4_000
PRECISION = 0.98
_MARGIN_STEPS = 1000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    if "@" not in text:
        return
    for run in _MAIL_RUN.finditer(text):
        at, start = text.find("@", run.start(), run.end()), run.start()
        while at >= 0:
            domain = _DOMAIN.match(text, at + 1) if at > start else None
            if domain:
                yield start, domain.end()
            start = domain.end() if domain else at + 1
            at = text.find("@", max(start, at + 1), run.end())


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def format_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) that match a kind's format, leftmost first and without overlap within a kind."""
    spans: list[Span] = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return sorted(spans, key=_by_place)


def _by_place(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that may be secrets, in text order; they may overlap each other and the format spans.

    These are long unbroken runs that hold a digit, their parts between / and =,
    keys of known shape inside them, numbers of persons and bank accounts, and
    whatever is assigned to a secret's name.
    """
    found = {*_assigned_values(text), *_ibans(text), *(m.span() for m in _NATIONAL_ID.finditer(text))}
    for a, b in _runs(text):
        if re.search("[0-9]", text[a:b]):
            found.add((a, b))
            found.update(m.span() for m in _RUN_PART.finditer(text, a, b) if re.search("[0-9]", m[0]))
            found.update(m.span() for m in _KNOWN_KEY.finditer(text, a, b))
    return sorted(found)


def _is_iban(number: str) -> bool:
    """Whether the check digits are right, with letters as 10 to 35."""
    joined = number.replace(" ", "")
    return len(joined) >= 15 and int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; capitals after one may look like its last groups, so these are left off until the check digits fit."""
    for m in _IBAN.finditer(text):
        start, end = m.span()
        while end > start and not _is_iban(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end


def _has_known_shape(value: str) -> bool:
    return bool(_KNOWN_SHAPE.fullmatch(value) or _NATIONAL_ID.fullmatch(value) or (_IBAN.fullmatch(value) and _is_iban(value)))


def _assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """What is assigned to a secret's name: up to the closing quote, or to the next name, quote or white space."""
    values, last, end, cuts = _VALUE.finditer(text), 0, 0, []
    for m in _ASSIGNMENT.finditer(text):
        start = m.end()
        if not _ASSIGNED.search(text[max(0, start - _CONTEXT_CHARS) : start]):
            continue
        quoted = text.find(text[start - 1], start, start + _LONGEST_QUOTED) if text[start - 1] in "\"'" else -1
        if quoted >= 0 and "\n" not in text[start:quoted]:
            if quoted > start:
                yield start, quoted
            continue
        # Many names may lie in one run of text, so its end and cuts are looked up once.
        while last <= start and (value := next(values, None)):
            last, end = value.end(), value.start() + len(value[0].rstrip(".,;:)]}"))
            cuts = [c.start() for c in _NEXT_NAME.finditer(text, value.start(), value.end())] if last > start else []
        at = bisect_left(cuts, start)
        stop = cuts[at] if at < len(cuts) else end
        if start < stop <= last:
            yield start, stop


def _runs(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in _RUN.finditer(text)]


class Measured:
    """A text with running counts of its kinds of characters, so that the features of a span cost the same at any length."""

    def __init__(self, text: str):
        self.text = text
        kinds = _KIND_OF[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]
        digit = kinds == 0
        marks = [digit, kinds == 1, kinds == 2, kinds == 3, kinds == 4, np.append(False, digit[1:] != digit[:-1])[: len(text)]]
        self._sums = np.zeros((len(text) + 1, len(marks)), np.int64)
        np.cumsum(np.transpose(marks), axis=0, out=self._sums[1:])

    def features(self, start: int, end: int) -> list[float]:
        """Format and context of one candidate."""
        n, before = end - start, self.text[max(0, start - _CONTEXT_CHARS) : start]
        digits, upper, lower, symbols, other, _ = (self._sums[end] - self._sums[start]).tolist()
        changes = int(self._sums[end, 5] - self._sums[start + 1, 5])
        run = self.text[start : min(end, start + 200)]
        return [
            float(min(n, 200)),
            digits / n,
            upper / n,
            lower / n,
            len(set(run)) / len(run),
            changes / n,
            symbols / n,
            float(before.rstrip("\"' ").endswith(("=", ":"))),
            float(bool(_ASSIGNED.search(before))),
            float(bool(_SURELY_ASSIGNED.search(before))),
            float(upper + lower + other == n),
            float(n <= 64 and _has_known_shape(run)),
        ]


def _kinds() -> np.ndarray:
    """Kind of each ASCII character: digit, capital, small letter, joining symbol; letters beyond ASCII are 4, the rest 5."""
    kinds = np.full(129, 5, np.int8)
    for kind, members in enumerate((string.digits, string.ascii_uppercase, string.ascii_lowercase, "-_/+=")):
        kinds[[ord(c) for c in members]] = kind
    kinds[128] = 4
    return kinds


_KIND_OF = _kinds()


def _weak_label(text: str, start: int, end: int) -> float:
    """1 for a value assigned to a secret's name, unless it reads like prose ("the key: patience"), or a known key's shape."""
    run, before = text[max(start, end - _LONGEST_LABELLED) : end], text[max(0, start - _CONTEXT_CHARS) : start]
    value = run.rpartition("=")[2] if "=" in run.rstrip("=") else run
    names = _SURELY_ASSIGNED if value.isalpha() else _ASSIGNED
    named = names.search((before + run[: len(run) - len(value)])[-2 * _CONTEXT_CHARS :])
    return float(bool(named or _has_known_shape(value)))


@dataclass(frozen=True)
class Trees:
    """Boosted regression trees as arrays, so that a task scores many candidates at once."""

    feature: list[list[int]]
    limit: list[list[float]]
    left: list[list[int]]
    right: list[list[int]]
    value: list[list[float]]
    weights: list[float]
    threshold: float = 0.0

    def margins(self, rows: list[list[float]]) -> np.ndarray:
        x, total = np.array(rows, float), np.zeros(len(rows))
        for feature, limit, left, right, value, weight in zip(
            *(map(np.array, part) for part in (self.feature, self.limit, self.left, self.right, self.value)), self.weights
        ):
            node = np.zeros(len(x), int)
            while (inner := feature[node] >= 0).any():
                down = np.where(x[np.arange(len(x)), feature[node]] <= limit[node], left[node], right[node])
                node = np.where(inner, down, node)
            total += weight * value[node]
        return total


def _examples(text: str | None) -> Iterator[tuple[list[float], float]]:
    """The candidates of a text and as many of its long words, with features and weak labels."""
    text = text or ""
    found = candidates(text)
    words = sorted({*_runs(text)} - {*found})[: len(found)] if found else []
    measured = Measured(text) if found else None
    for a, b in found + words:
        yield measured.features(a, b), _weak_label(text, a, b)


def _made_up_iban(rng: random.Random) -> str:
    account = f"{rng.randrange(10**18):018}"
    number = f"DE{98 - int(account + '131400') % 97:02}{account}"
    return " ".join(number[i : i + 4] for i in range(0, 22, 4)) if rng.random() < 0.5 else number


def _made_up_texts(seed: int, each: int = 60) -> list[str]:
    """Texts with random secrets and with harmless runs, so that rare kinds are known even where a corpus has few."""
    rng = random.Random(seed)
    letters, capitals = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits

    def word(n: int) -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=n))

    texts = []
    for _ in range(each):
        texts += [
            f"{word(5)} AKIA{''.join(rng.choices(capitals, k=16))} {word(7)}",
            f"{word(4)} ghp_{''.join(rng.choices(letters, k=36))}",
            f"{word(3)} {rng.getrandbits(rng.choice([128, 160])):032x} {word(4)}",
            f"password={''.join(rng.choices(letters, k=rng.randint(12, 24)))}",
            f'token = "{"".join(rng.choices(letters, k=rng.randint(16, 40)))}"',
            f"password: {word(rng.randint(4, 9))}{rng.randrange(100)}",
            f"password = {word(3).title()}{rng.randrange(10)}{word(4)}&{rng.randrange(10)} {word(5)}",
            f"api_key: {word(rng.randint(6, 20))}",
            f"{word(4)} {rng.randint(100, 665)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)} {word(6)}",
            f"{word(7)} {_made_up_iban(rng)} {word(3)}",
            f"date of birth: {rng.randint(1930, 2010)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}, {word(5)}",
            f"{word(3)} key: {word(rng.randint(2, 12))} {word(4)}, {word(5)} secret: {word(rng.randint(2, 12))}",
            f"{word(6)} {word(12)}{rng.randrange(100)} {word(5)}-{rng.randrange(1990, 2030)}-{word(6)} {word(14)}",
            f"{rng.randrange(10**13, 10**17)} 20{rng.randrange(30):02}-{rng.randrange(12):02}-{rng.randrange(28):02}-{word(3)}",
            f"{word(8).title()}{rng.randrange(10)}{word(6)} {word(4)}_{word(5)}_{rng.randrange(10**4)} {word(9).upper()}{rng.randrange(1000)}",
        ]
    return texts


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for text in batch.column(0).to_pylist() for row in _examples(text)]
        x, y = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.float64())], ["x", "label"])


def _margin_counts(trees: Trees):
    """Number of candidates per step of margin and label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for text in batch.column(0).to_pylist() for row in _examples(text)]
            if rows:
                x, labels = zip(*rows)
                steps = np.floor(trees.margins(x) * _MARGIN_STEPS).astype(np.int64)
                found, n = np.unique(2 * steps + np.array(labels, np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array(found & 1), pa.array(n)], ["step", "label", "n"])

    return run


def calibrated(trees: Trees, docs: DataFrame, precision: float = PRECISION) -> Trees:
    """``trees`` with the threshold set on the candidates of all ``docs`` and on made-up ones that the trees haven't seen.

    From the lowest margin on that it selects, candidates reach ``precision``, or
    come as close to it as they can.  It lies midway to the next margin that
    occurs, and at 0 if there is none above 0.
    """
    made_up = docs.sparkSession.createDataFrame([(t,) for t in _made_up_texts(12)], "text string")
    texts = docs.select(F.col("text").cast("string").alias("text")).union(made_up)
    steps = texts.mapInArrow(_margin_counts(trees), "step long, label long, n long").where("step >= 0").groupBy("step")
    counts = steps.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).orderBy(F.desc("step")).toPandas()
    right = (counts["right"].cumsum() / counts["n"].cumsum()).to_numpy()
    lowest = np.flatnonzero(right >= min(precision, right.max()))[-1]
    reached = counts["step"].to_list()
    between = (reached[lowest] + reached[lowest + 1]) / 2 if lowest + 1 < len(reached) else 0.0
    return replace(trees, threshold=between / _MARGIN_STEPS)


def fit_trees(docs: DataFrame, most: int = FIT_CANDIDATES) -> Trees | None:
    """Fit boosted trees on the first ``most`` candidates of ``docs`` and set their threshold on those of all documents.

    Labels are weak: assignments to a secret's name and shapes of known keys
    and numbers count as secrets, other candidates don't.  Without any
    candidate in ``docs`` no trees are needed, and None is returned.
    """
    spark = docs.sparkSession
    sample = docs.select(F.col("text").cast("string")).mapInArrow(_sampled, "x array<double>, label double").take(most)
    if not sample:
        return None
    sample += [Row(x=x, label=y) for text in _made_up_texts(11) for x, y in _examples(text)]
    table = spark.createDataFrame(sample, "x array<double>, label double").coalesce(1)
    table = table.select("label", array_to_vector("x").alias("features"))
    model = GBTClassifier(maxDepth=3, maxIter=10, stepSize=0.3, seed=7).fit(table)
    path = fresh_dir(spark, "trees")
    model.write().save(path)
    nodes: dict[int, dict] = {}
    for r in spark.read.parquet(f"{path}/data").collect():
        nodes.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"]
    trees = [[t[i] for i in range(len(t))] for _, t in sorted(nodes.items())]
    fitted = Trees(
        [[n["split"]["featureIndex"] if n["leftChild"] >= 0 else -1 for n in t] for t in trees],
        [[n["split"]["leftCategoriesOrThreshold"][0] if n["leftChild"] >= 0 else 0.0 for n in t] for t in trees],
        [[n["leftChild"] for n in t] for t in trees],
        [[n["rightChild"] for n in t] for t in trees],
        [[n["prediction"] for n in t] for t in trees],
        list(model.treeWeights),
    )
    return calibrated(fitted, docs)


def all_spans(text: str, base: list[Span], trees: Trees | None) -> list[Span]:
    """The format spans and the candidates that the trees select, in text order.

    Selected candidates that overlap become one secret.  It may overlap format
    spans, but isn't listed if one of them holds all of it.
    """
    found = candidates(text) if trees else []
    if not found:
        return base
    measured = Measured(text)
    chosen = trees.margins([measured.features(a, b) for a, b in found]) >= trees.threshold
    starts, reached = [start for _, start, _ in base], list(accumulate((end for _, _, end in base), max))
    secrets: list[Span] = []
    for (a, b), yes in zip(found, chosen):
        before = bisect_right(starts, a)
        if not yes or (before and reached[before - 1] >= b):
            continue
        if secrets and a < secrets[-1][2]:
            secrets[-1] = ("secret", secrets[-1][1], max(b, secrets[-1][2]))
        else:
            secrets.append(("secret", a, b))
    return sorted([*base, *secrets], key=_by_place)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): counts per format kind, all spans and the redacted text.

    A null text counts as empty and stays null when redacted.  Offsets count
    code points, ends are exclusive.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                base = format_spans(text or "")
                spans = all_spans(text or "", base, trees)
                counts = [sum(s[0] == k for s in base) for k in FORMAT_KINDS]
                digest = hashlib.sha256(_written(base).encode()).hexdigest()
                rows.append((doc, *counts, digest, _written(spans), text if text is None else redact(text, spans)))
            types = [pa.int64()] * 5 + [pa.string()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)

    names = ["doc_id", *(f"n_{k}" for k in FORMAT_KINDS), "base_sha256", "spans", "redacted"]
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return ids.mapInArrow(run, ", ".join(f"{n} {'long' if i < 5 else 'string'}" for i, n in enumerate(names)))


def redacted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all other columns stay as they are."""
    trees, schema = fit_trees(docs), docs.schema
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None else redact(t, all_spans(t, format_spans(t), trees)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, schema)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document of the source."""
    docs = read_table(spark, source_dir, "documents", "doc_id", "text")
    return find_personal_data(docs, fit_trees(docs)).drop("redacted")
