"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Exact patterns find whatever is written in full.  A conditional random field, trained
on a small labelled table, adds what they miss: numbers and addresses that context and word
shapes give away though a pattern does not fit, such as a phone number that runs into a card number.

The model labels words.  A word without a digit or @ is never personal data here, so the chain
is split at such words without changing the best labels, and only the few runs of other
words are decoded.

Defined cases: a missing text is an empty one and has no spans; rows are judged one by one, so rows that
repeat fare alike; without labelled rows the patterns work alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.llm.corpus import WORD, table, whole_text
from reviewdesk.llm.crf import ChainModel, train

KINDS = ("email", "ip", "card", "phone")
LABELS = ["other", *(f"{place} {kind}" for kind in KINDS for place in ("first", "next"))]
#: Rows of the table from which the model learns, at most.
TRAINING_ROWS = 2000
#: Words of a run that training uses, at most.
TRAINING_RUN = 40

Span = tuple[int, int, str]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails from the start of a run of digits fails from every place in it.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_RUN = re.compile(r"[0-9]+|[^\W\d_]+")
_PLUS = re.compile(r"\+[0-9]")
_MARK = re.compile(r"[0-9@]")
_WORD = re.compile(WORD)


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            yield start, end, "email"
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


@lru_cache(maxsize=100_000)
def shape_features(word: str) -> tuple[str, ...]:
    """What the model sees of a word: runs of digits by length, letters as x, the rest as it is.

    Long numbers also tell whether their last digit checks, which a shape can't show.
    """
    word = word[:100]
    shape = _RUN.sub(lambda m: str(min(len(m[0]), 20)) if "0" <= m[0][0] <= "9" else "x", word)
    digits = "".join(c for c in word if "0" <= c <= "9")
    checks = luhn(digits) if len(digits) >= 12 else None
    return (f"shape {shape} {checks}", f"digits {min(len(digits), 20)} {checks}", f"first {shape[0]}", f"last {shape[-1]}", f"at {'@' in word}", "any")


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of what the patterns find, by start, then by kind as in KINDS."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m.groups()):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def marked_runs(text: str) -> list[list[tuple[int, int]]]:
    """The runs of neighbouring words with a digit or @, as places in the text."""
    runs: list[list[tuple[int, int]]] = []
    last = None
    for i, m in enumerate(_WORD.finditer(text)):
        if _MARK.search(text, *m.span()):
            if last is None or last != i - 1:
                runs.append([])
            runs[-1].append(m.span())
            last = i
    return runs


def labelled_runs(text: str, spans: list[Span]) -> Iterator[tuple[list[str], list[str]]]:
    """(words, labels) of the runs in a text whose personal data is in ``spans``."""
    for run in marked_runs(text):
        labels, before = [], None
        for start, end in run:
            own = next((s for s in spans if s[0] < end and start < s[1]), None)
            labels.append("other" if own is None else f"{'next' if own == before else 'first'} {own[2]}")
            before = own
        yield [text[a:b] for a, b in run[:TRAINING_RUN]], labels[:TRAINING_RUN]


def train_model(rows: Iterable[tuple[str, list[Span]]]) -> ChainModel:
    """A model from a small table of texts and the personal data in them."""
    return train([run for text, spans in rows for run in labelled_runs(text, spans)], LABELS, shape_features)


def _spans_of(text: str, run: list[tuple[int, int]], labels: list[str]) -> Iterator[Span]:
    """Neighbouring words of a kind as one span, without the punctuation around it."""
    start = end = None
    for (a, b), label in [*zip(run, labels), ((0, 0), "other")]:
        place, _, kind = label.partition(" ")
        if start is not None and (place != "next" or kind != current):
            while end > start and not text[end - 1].isalnum():
                end -= 1
            while start < end and not (text[start].isalnum() or text[start] in "+("):
                start += 1
            yield start, end, current
            start = None
        if kind:
            start, end, current = (a if start is None else start), b, kind


def all_spans(texts: list[str], model: ChainModel | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these together with those that the model adds."""
    base = [pattern_spans(text) for text in texts]
    if model is None:
        return [(own, own) for own in base]
    runs = [(i, run) for i, text in enumerate(texts) for run in marked_runs(text)]
    labels = model.decode([[texts[i][a:b] for a, b in run] for i, run in runs])
    both = [list(own) for own in base]
    for (i, run), own in zip(runs, labels):
        if any(label != "other" for label in own):
            near = [s for s in base[i] if s[0] < run[-1][1] and run[0][0] < s[1]]
            new = [s for s in _spans_of(texts[i], run, own) if not any(s[0] < b[1] and b[0] < s[1] for b in near)]
            both[i] += new
    return [(own, sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))) for own, spans in zip(base, both)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _finder(model: ChainModel | None) -> Callable:
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("base_sha256", pa.string()), ("spans", pa.string())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = [i for i, text in enumerate(batch["text"]) if text.as_py()]
            found = dict(zip(marked, all_spans([batch["text"][i].as_py() for i in marked], model)))
            rows = []
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                base, spans = found.get(i, ([], []))
                counts = {f"n_{k}": sum(s[2] == k for s in base) for k in KINDS}
                sha = hashlib.sha256(_written(base).encode()).hexdigest()
                rows.append({"doc_id": doc_id, **counts, "base_sha256": sha, "spans": _written(spans)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return find


def find_personal_data(docs: DataFrame, model: ChainModel | None) -> DataFrame:
    """doc_id, how many spans of each kind the patterns find, their hash, and all spans of each document.

    A span is written as kind:start:end in characters, the end exclusive.
    """
    # Texts without a digit or @ have no spans; they stay out of Python.
    text = F.when(whole_text().rlike("[0-9@]"), F.col("text")).alias("text")
    schema = "doc_id long, " + "".join(f"n_{k} long, " for k in KINDS) + "base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(_finder(model), schema)


def pattern_labelled_rows(docs: DataFrame, rows: int = TRAINING_ROWS) -> list[tuple[str, list[Span]]]:
    """At most ``rows`` texts with digits or @, chosen by hash, labelled by the patterns.

    Texts with a number after + that no pattern takes are no examples: what it is stays open.
    """
    marked = docs.filter(F.col("text").rlike("[0-9@]") & (F.length("text") < 20_000))
    marked = marked.select("text", F.xxhash64("doc_id", "text").alias("h"))
    # The hashes are chosen first, so that only the chosen texts leave their partitions; repeated rows count once.
    chosen = F.broadcast(marked.select("h").orderBy("h").limit(rows))
    some = marked.join(chosen, "h", "left_semi").groupBy("h").agg(F.min("text").alias("text")).orderBy("h")
    labelled = [(row.text, pattern_spans(row.text)) for row in some.collect()]
    taken = lambda m, spans: any(start <= m.start() < end for start, end, _ in spans)
    return [(text, spans) for text, spans in labelled if all(taken(m, spans) for m in _PLUS.finditer(text))]


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of ``folder``, with a model trained on a labelled sample of them."""
    docs = table(spark, folder, "documents")
    return find_personal_data(docs, train_model(pattern_labelled_rows(docs)))
