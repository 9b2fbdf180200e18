"""Personal data: e-mail and IP addresses, payment cards and phone numbers.

Plain patterns find the well-formed ones.  People also write the same number
again without its country code, or a mail account without its domain.  A
skip-chain conditional random field finds those: places in a text that look like
a found one are linked to it and to each other however far apart they are,
neighbouring places are linked too, and loopy message passing settles one label
for each place.  The potentials are learned from a bounded sample of texts, in
which the patterns give the labels.  What the patterns found always stays.

Null text counts as empty.  Every input row gets one result row, repeated rows
and ids included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.llm.spans import SPAN, count_of, spans_text
from crmpages.llm.tables import read_table, small_batches

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)  # the label of places that are no personal data

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ACCOUNT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Places that may hold a number again, in another form.
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}")
LINE_DIGITS = 7
MIN_ACCOUNT = 5

# Texts from which the potentials are learned; about this many are read.
SAMPLE_TEXTS = 5_000
NEAR_CHARS = 40
SMOOTHING = 0.5
# Linked places of one form keep their label, as if seen this often for each label.
SAME_LABEL = 20.0
MESSAGE_ROUNDS = 10


class Place(NamedTuple):
    start: int
    end: int
    label: int
    form: str


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, looked for from
    each ``@`` so that long runs of letters cost no more than others."""
    last = at = 0
    while m := DOMAIN.search(text, at):
        start = m.start()
        while start > last and text[start - 1] in ACCOUNT:
            start -= 1
        if start < m.start():
            yield start, m.end()
            last = at = m.end()
        else:
            at = m.start() + 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def found_by_pattern(text: str) -> list[tuple[int, int, int]]:
    """(start, label, end) of all well-formed personal data, in order."""
    found = [(s, 0, e) for s, e in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def form_of(text: str, label: int) -> str:
    """What two places have in common if they hold the same thing."""
    return text.partition("@")[0].lower() if label == 0 else digits_of(text)[-LINE_DIGITS:]


def places_of(text: str, found: list[tuple[int, int, int]], alike: bool = True) -> list[Place]:
    """The found spans, and every other place with the form of one of them
    (or, if not ``alike``, every other number with none of their forms)."""
    places = [Place(s, e, label, form_of(text[s:e], label)) for s, label, e in found]
    forms = {p.form for p in places}
    again = [(m.start(), m.end(), digits_of(m[0])[-LINE_DIGITS:]) for m in NUMBER.finditer(text)]
    accounts = {f for f in forms if len(f) >= MIN_ACCOUNT and not f.isdigit()}
    if accounts and alike:
        words = re.finditer(r"[A-Za-z0-9._%+-]+", text)
        again += [(m.start(), m.end(), w) for m in words if (w := m[0].lower().rstrip(".")) in accounts]
    taken = [(s, e) for s, _, e in found]
    at = 0
    for start, end, form in sorted(again):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        free = at == len(taken) or taken[at][0] >= end
        if free and (form in forms) == alike:
            places.append(Place(start, end, OTHER, form))
    return sorted(places)


def links_of(places: list[Place]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours close to each other, and each place with the one before of the same form."""
    near, same, last = [], [], {}
    for i, p in enumerate(places):
        if i and p.start - places[i - 1].end <= NEAR_CHARS:
            near.append((i - 1, i))
        if p.form in last:
            same.append((last[p.form], i))
        last[p.form] = i
    return near, same


class Potentials(NamedTuple):
    """Logarithms: of each label's share, and of how much oftener than by chance two labels meet."""

    single: np.ndarray
    near: np.ndarray
    same: np.ndarray


def learned(counts: dict[tuple[str, int, int], int]) -> Potentials:
    """Potentials from counts of labels and of linked pairs of labels."""
    tables = {k: np.full((OTHER + 1, OTHER + 1), SMOOTHING) for k in ("single", "near", "same")}
    tables["same"] += SAME_LABEL * np.eye(OTHER + 1)
    for (kind, a, b), n in counts.items():
        tables[kind][a, b] += n
    share = np.diag(tables["single"]) / np.diag(tables["single"]).sum()

    def together(t: np.ndarray) -> np.ndarray:
        t = (t + t.T) / (t + t.T).sum()
        return np.log(t / np.outer(t.sum(0), t.sum(1)))

    return Potentials(np.log(share), together(tables["near"]), together(tables["same"]))


def counted(text: str) -> Counter:
    """Labels and linked pairs of labels in one text.

    Places that look like a found one have no certain label and are left out.
    """
    places = places_of(text, found_by_pattern(text), alike=False)
    near, same = links_of(places)
    counts = Counter(("single", p.label, p.label) for p in places)
    counts.update(("near", places[a].label, places[b].label) for a, b in near)
    counts.update(("same", places[a].label, places[b].label) for a, b in same)
    return counts


def settled(places: list[Place], potentials: Potentials) -> np.ndarray:
    """The most probable label of each place by loopy message passing."""
    near, same = links_of(places)
    own = np.tile(potentials.single, (len(places), 1))
    for i, p in enumerate(places):
        if p.label != OTHER:  # found by a pattern: certain
            own[i] = -50.0
            own[i, p.label] = 0.0
    links = np.array(near + same)
    a, b = np.concatenate([links, links[:, ::-1]]).T  # a message each way
    joint = np.concatenate([np.tile(t, (len(x), 1, 1)) for t, x in ((potentials.near, near), (potentials.same, same))])
    joint = np.concatenate([joint, joint.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(len(links)) + len(links), np.arange(len(links))])
    messages = np.zeros((len(a), OTHER + 1))
    for _ in range(MESSAGE_ROUNDS):
        belief = own.copy()
        np.add.at(belief, b, messages)
        out = (belief[a] - messages[back])[:, :, None] + joint
        top = out.max(axis=1, keepdims=True)
        messages = np.log(np.exp(out - top).sum(axis=1)) + top[:, 0]
        messages -= messages.max(axis=1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, b, messages)
    return belief.argmax(axis=1)


def spans_in(text: str, potentials: Potentials) -> tuple[list[tuple], list[tuple]]:
    """(start, rank, end, kind) found by pattern, and found in all."""
    found = found_by_pattern(text)
    base = [(s, label, e, KINDS[label]) for s, label, e in found]
    if not found:  # no place can look like a found one
        return base, base
    places = places_of(text, found)
    if len(places) == len(found):
        return base, base
    labels = settled(places, potentials)
    more = [(p.start, int(x), p.end, KINDS[x]) for p, x in zip(places, labels, strict=True) if p.label == OTHER != x]
    return base, sorted(base + more)


def learn(docs: DataFrame) -> Potentials:
    """Potentials from about ``SAMPLE_TEXTS`` texts, chosen by a hash of the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                total.update(counted(text))
        rows = [(*k, n) for k, n in total.items()]
        columns = list(zip(*rows, strict=True)) or [[], [], [], []]
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["link", "a", "b", "n"]
        )

    rows = max(docs.count(), 1)
    chosen = F.pmod(F.xxhash64("text"), F.lit(rows)) < SAMPLE_TEXTS
    sample = docs.select(F.col("text").cast("string")).where(F.col("text").isNotNull() & chosen)
    counts = sample.mapInArrow(count, "link string, a long, b long, n long").groupBy("link", "a", "b").agg(F.sum("n"))
    return learned({(r[0], r[1], r[2]): r[3] for r in counts.collect()})  # at most 75 rows


def with_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans found by pattern (``base``) and all ``spans`` of every row."""
    potentials = learn(docs)
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pairs = [spans_in(t or "", potentials) for t in batch.column(1).to_pylist()]
            found = [
                pa.array([[dict(zip(("start", "rank", "end", "kind"), s, strict=True)) for s in p[i]] for p in pairs], pa.list_(span))
                for i in (0, 1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["doc_id", "base", "spans"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, f"doc_id long, base array<{SPAN}>, spans array<{SPAN}>")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``[email]``."""
    potentials = learn(docs)
    at = docs.columns.index("text")

    def mask(text: str | None) -> str | None:
        out, last = [], 0
        for start, _, end, kind in spans_in(text or "", potentials)[1]:
            if start >= last:
                out += [text[last:start], f"[{kind}]"]
            last = max(last, end)
        return text if not out else "".join(out) + text[last:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = pa.array(map(mask, batch.column(at).to_pylist()), pa.string())
            yield batch.set_column(at, batch.schema.field(at).with_type(pa.string()), texts)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``."""
    df = with_personal_data(read_table(spark, folder, "documents"))
    return df.select(
        "doc_id",
        *[count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
