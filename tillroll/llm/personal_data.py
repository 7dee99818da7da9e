"""Personal data in texts by weak supervision.

Candidate spans are judged by three labelers that may vote for, against or not
at all: the shape of the text, a gazetteer, and the words before it.
Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is; its posteriors train a logistic classifier over votes
and shape, which decides on every candidate.  Spans of the strict formats
always stay.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.session import checkpoint
from tillroll.sources.tables import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "local_phone", "national_id", "name"]

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?<!\+[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])")
_NATIONAL_ID = re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")

# Titles that stand before a person's name, in several languages; the long ones also in lower case.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Mme", "Mlle", "Madame", "Monsieur", "Sr", "Sra", "Señor", "Señora"]
# Common given names.
GIVEN_NAMES = frozenset(
    "Alejandro Alice Ana André Andreas Andrew Anna Anne Antoine Antonio Barbara Camille Carlos Carmen Catherine Charles "
    "Chloé Christine Christopher Claire Daniel David Diego Élise Elizabeth Émile Emily Emma Fernando François Françoise "
    "Friedrich George Günter Hans Heinrich Hélène Henri Ingrid Isabel Jacques James Javier Jean Jennifer Jérôme Jessica "
    "Joachim Johann John Jorge José Joseph Juan Julia Jürgen Karl Katharina Klaus Laura Linda Lucía Luis Manuel Margaret "
    "Maria María Marie Mary Matthew Michael Michel Miguel Monika Nicolas Patricia Paul Pedro Peter Petra Philippe Pierre "
    "Rafael Rebecca Richard Robert Sabine Sarah Sébastien Sofia Sofía Sophie Stefan Susan Teresa Thérèse Thomas Ursula "
    "Uwe Véronique William Wolfgang".casefold().split()
)
# Capitalised words that follow a cue but name no person: forms of address, days and months.
NOT_NAMES = frozenset(
    "All Colleagues Customer Customers Friend Friends Madam Sir Sirs Team The "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday "
    "January February March April May June July August September October November December".casefold().split()
)
_UPPER = "[" + "".join(c for c in map(chr, range(0x10000)) if c.isalpha() and c.isupper()) + "]"
# Accents may be characters of their own.
_LETTER = r"(?:[^\W\d_]|[\u0300-\u036F])"
_TITLE = r"(?:" + "|".join([*TITLES, *(t.lower() for t in TITLES if len(t) > 4)]) + r")(?!\w)\.?"
_PART = rf"(?:{_TITLE}|(?:{_UPPER}\.)+|{_UPPER}{_LETTER}*(?:['’-]{_LETTER}+)*)"
_PARTICLES = r"(?:(?:da|de|del|della|der|di|du|la|las|los|van|von|zu)[\x20\xA0])*"
_CAPITALISED = re.compile(rf"(?<![\w'’-]){_PART}(?:[\x20\xA0]{_PARTICLES}{_PART})*(?!\w)")
_ANNOUNCED = re.compile(r"([^\W\d_]+)(?:\x20(?:is|by))?[,:]?\s+\Z")
_IS_TITLE = re.compile(_TITLE + r"\Z")
# Words that announce each kind when they stand shortly before it.
CUES = {
    "email": "email mail contact write kontakt correo",
    "ip": "ip host server address client",
    "card": "card visa mastercard credit karte carte tarjeta",
    "phone": "phone tel call fax mobile telefon appelez",
    "local_phone": "phone tel call fax mobile",
    "national_id": "ssn social security id",
    "name": "dear name from signed regards contact kontakt liebe lieber querido querida cher chère",
}
_CUES = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_WORD = re.compile(r"[^\W\d_]+")
CONTEXT_CHARS = 40


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` takes the longest local part before it that no earlier match used."""
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        start = floor + len(before.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[spans.Span]:
    """Spans in the strict formats, by kind as listed and then start."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _names(text: str) -> Iterator[tuple[int, int]]:
    """Runs of capitalised words from a title or given name on, or whole after a word that announces a name."""
    for run in _CAPITALISED.finditer(text):
        words = [(m.start(), m[0]) for m in re.finditer(r"[^\x20\xA0]+", run[0])]
        named = [not _IS_TITLE.match(word) and word.casefold() not in NOT_NAMES for _, word in words]
        before = _ANNOUNCED.search(text, max(0, run.start() - CONTEXT_CHARS), run.start())
        if before and before[1].lower() in _CUES["name"]:
            first = 0
        else:
            first = next((k for k, (_, word) in enumerate(words) if _IS_TITLE.match(word) or _is_given(word)), len(words))
            # The capitalised cue may itself open the run, as in "Dear Priya".
            cue = next((k + 1 for k, (_, word) in enumerate(words[:first]) if word.lower() in _CUES["name"]), first)
            first = min(first, cue)
        if any(named[first:]):
            yield run.start() + words[first][0], run.end()


def _is_given(word: str) -> bool:
    """Whether the word, or a part of it as in Jean-Pierre, is a common given name."""
    return not GIVEN_NAMES.isdisjoint(unicodedata.normalize("NFC", word).casefold().split("-"))


def loose_spans(text: str, taken: list[spans.Span]) -> list[spans.Span]:
    """Further candidates that overlap no strict span."""
    found = [("name", *span) for span in _names(text)]
    if _DIGIT.search(text):
        found += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
        found += [("national_id", *m.span()) for m in _NATIONAL_ID.finditer(text)]
    return [s for s in found if all(s[2] <= a or b <= s[1] for _, a, b in taken)]


class Votes(NamedTuple):
    """1 for personal data, -1 against, 0 for no opinion."""

    shape: int
    gazetteer: int
    context: int


def vote(text: str, span: spans.Span) -> Votes:
    kind, start, end = span
    own = text[start:end]
    digits = _digits(own)
    words = own.replace("\xa0", " ").split(" ") if kind == "name" else []
    titled = bool(words and _IS_TITLE.match(words[0]))
    if kind in BASE_KINDS:
        shape = 1
    elif kind == "name":
        shape = 1 if len(words) - titled > 1 else 0
    else:
        shape = -1 if len(set(digits)) < 3 else 1
    gazetteer = 0
    if kind == "name":
        gazetteer = 1 if titled or any(map(_is_given, words)) else 0
    elif kind == "card":
        gazetteer = 1 if digits[0] in "3456" else -1  # the first digits that card issuers use
    elif kind == "ip":
        gazetteer = -1 if own.startswith(("0.", "127.")) else 0
    elif kind == "national_id":
        gazetteer = -1 if digits[:3] in ("000", "666") or digits[0] == "9" else 1  # prefixes never issued
    before = _WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())
    return Votes(shape, gazetteer, 1 if titled or not _CUES[kind].isdisjoint(before) else 0)


def _features(kind: str, votes: Votes) -> np.ndarray:
    return np.array([1.0, *(v == 1 for v in votes), *(v == -1 for v in votes), *(kind == k for k in KINDS)], float)


def estimate_posteriors(patterns: dict[tuple, float], rounds: int = 50) -> dict[tuple, float]:
    """Probability of personal data for each (kind, votes) pattern, weighted by its count.

    Each labeler has a table of vote probabilities for either truth, shared by
    all kinds; each kind has a prior of its own.  The start trusts the majority.
    """
    keys = list(patterns)
    weight = np.array([patterns[k] for k in keys], float)
    votes = np.array([k[1] for k in keys], int).reshape(-1, len(Votes._fields))
    kinds = np.array([KINDS.index(k[0]) for k in keys], int)
    belief = np.clip(0.5 + 0.2 * votes.sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        score = np.zeros((2, len(keys)))
        for truth, share in enumerate((1 - belief, belief)):
            mass = weight * share
            prior = np.bincount(kinds, mass, len(KINDS)) + 1
            score[truth] = np.log(prior[kinds])
            for column in votes.T:
                table = np.bincount(column + 1, mass, 3) + 1
                score[truth] += np.log(table[column + 1] / table.sum())
        belief = 1 / (1 + np.exp(score[0] - score[1]))
    return dict(zip(keys, belief.tolist()))


def train_classifier(patterns: dict[tuple, float], posteriors: dict[tuple, float], steps: int = 500) -> np.ndarray:
    """Weights of a logistic classifier fitted to the posteriors."""
    x = np.array([_features(*k) for k in patterns])
    y = np.array([posteriors[k] for k in patterns])
    w = np.array(list(patterns.values()), float)
    w /= w.sum()
    theta = np.zeros(x.shape[1])
    for _ in range(steps):
        theta -= 2.0 * (x.T @ (w * (1 / (1 + np.exp(-x @ theta)) - y)) + 1e-4 * theta)
    return theta


_FOUND = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
    "candidates array<struct<kind:string,start:long,end:long,strict:boolean,votes:array<int>>>"
)
_CANDIDATE = pa.struct([*spans.SPAN_TYPE, pa.field("strict", pa.bool_()), pa.field("votes", pa.list_(pa.int32()))])
_FOUND_ARROW = pa.schema(
    [("doc_id", pa.int64()), *[(f"n_{k}", pa.int64()) for k in BASE_KINDS], ("base_sha256", pa.string()),
     ("candidates", pa.list_(_CANDIDATE))]
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(doc_id: int | None, text: str | None) -> dict:
        text = text or ""
        strict = strict_spans(text)
        counts = {f"n_{k}": sum(s[0] == k for s in strict) for k in BASE_KINDS}
        candidates = [
            {"kind": s[0], "start": s[1], "end": s[2], "strict": is_strict, "votes": list(vote(text, s))}
            for is_strict, group in ((True, strict), (False, loose_spans(text, strict))) for s in group
        ]
        return {"doc_id": doc_id, **counts, "base_sha256": spans.digest(strict), "candidates": candidates}

    return spans.map_texts(batches, _FOUND_ARROW, row)


def _accepted(found: DataFrame) -> Column:
    """An array of the ``kind`` and votes that the trained classifier accepts."""
    counts = found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes").count().collect()
    patterns = {(r["kind"], tuple(r["votes"])): float(r["count"]) for r in counts}
    if not patterns:
        return F.array().cast("array<string>")
    theta = train_classifier(patterns, estimate_posteriors(patterns))
    good = [f"{kind}{list(votes)}" for kind, votes in patterns if _features(kind, Votes(*votes)) @ theta > 0]
    return F.array(*map(F.lit, good)).cast("array<string>")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document with its strict counts and digest, and all accepted ``found`` spans.

    A null text counts as empty; equal rows are judged alike.  Only the counts
    of vote patterns, at most 27 per kind, reach Spark's driver.
    """
    found = checkpoint(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, _FOUND))
    accepted = _accepted(found)

    def stays(c: Column) -> Column:
        pattern = F.concat(c["kind"], F.lit("["), F.array_join(c["votes"], ", "), F.lit("]"))
        return c["strict"] | F.array_contains(accepted, pattern)

    return found.withColumn("found", F.filter("candidates", stays)).drop("candidates")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts, a digest of the strict spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    ordered = F.sort_array(
        F.transform("found", lambda s: F.struct(F.array_position(kinds, s["kind"]), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    text = F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.withColumn("spans", text).drop("found")
