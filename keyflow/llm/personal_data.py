"""Personal data in texts: plain patterns, and a conditional random field for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
forms are found by patterns. Numbers without a country code, spelled-out
addresses, keys and passwords depend on the words around them. These come from
a linear-chain conditional random field over the shapes of neighbouring words,
trained in a moment from a small labelled table.

Most words hold no digit, at sign, equals sign or inner dot and are never part
of a span, which the model takes as given. The chain therefore falls into short runs of
other words. The best labels of all runs in a block of texts are decoded side
by side in NumPy.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.llm.personal_examples import EXAMPLES
from keyflow.llm.word_arrays import Splitter, Words, blocks, numbered

KINDS = ("email", "ip", "card", "phone", "secret")
# Outside, then the first word and the later words of each kind.
LABELS = ("", *(f"{part}{kind}" for kind in KINDS for part in ("+", "-")))
SPANS = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"
# A word is described to itself and to its neighbours: two words before to one after.
_OFFSETS = (-2, -1, 0, 1)
_NEVER = -1e4

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# IP, card and phone numbers lie within such a stretch, the plus of a phone number before it.
_NUMBERS = re.compile(r"[0-9][0-9 ().-]{6,}")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = re.compile("[^0-9]")

_DOT = re.compile(r"\w\.\w|\bdot\b", re.I)

_OPEN = re.compile(r"[0-9@=]|[A-Za-z][._][A-Za-z]")
_EDGE = "\"'.,;:!?<>|"
_NAMED = re.compile(r"(?:\w+=)?[\"'.,;:!?<>|]*")
_RUNS = re.compile(r"[0-9]+|[a-z]+|[A-Z]+|[^\W\d_]+|.", re.S)
_MARKED = re.compile(r"\{(\w+)\|(.*?)\}")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of every match of a pattern, in time proportional to the text."""
    found = []
    last = 0
    for m in _DOMAIN.finditer(text):
        before = text[last : m.start()]
        size = len(before) - len(before.rstrip(_LOCAL))
        if size:
            found.append((m.start() - size, m.end(), "email"))
        # The part before an at sign cannot reach over an earlier address or at sign.
        last = m.end() if size else m.start() + 1
    for numbers in _NUMBERS.finditer(text):
        start, end = numbers.span()
        found += [(*m.span(), "ip") for m in _IP.finditer(text, start, end) if _is_ip(m[0])]
        found += [(*m.span(), "card") for m in _CARD.finditer(text, start, end) if _is_card(m[0])]
        m = _PHONE.match(text, start - 1, end) if start else None
        if m and 10 <= len(_NO_DIGITS.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


def _is_ip(text: str) -> bool:
    """True if no part is above 255, leading zeros aside."""
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    """True for 14 to 19 digits whose last one is the right check digit."""
    digits = _NO_DIGITS.sub("", text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_possible(kind: str, value: str) -> bool:
    """False for a span of the model that cannot be what it was taken for."""
    if kind == "card":
        return _is_card(value)
    if kind == "ip":
        quads = _IP.search(value)
        return _is_ip(quads[0]) if quads else value.count(":") > 1
    if kind == "phone":
        return 7 <= len(_NO_DIGITS.sub("", value)) <= 15
    if kind == "email":
        return bool(_DOT.search(value))
    return len(value) >= 6


def word_features(word: str) -> list[str]:
    """What the model sees of a word: its shape, its digits and length, and the word itself if it has letters only."""
    core = word.strip(_EDGE)
    runs = _RUNS.findall(core[:200])
    shape = "".join("0" if r[0].isdigit() else ("A" if r.isupper() else "a") if r[0].isalpha() else r for r in runs)
    digits = [len(r) for r in runs if r[0].isdigit()]
    has_letters = any(r[0].isalpha() for r in runs)
    features = ["any", f"shape {shape[:8]}", "groups " + " ".join(str(min(d, 9)) for d in digits[:5]), f"digits {min(sum(digits), 20) // 3}",
                f"length {min(len(core), 40) // 4}", f"marks {''.join(sorted({c for c in shape if c not in '0Aa'}))}"]
    if digits and has_letters:
        features.append("mixed" if len(core) < 16 else "long mixed")
    if core.strip("()[]").isalpha():
        features.append(f"word {core.strip('()[]').lower()}")
    elif "=" in core or ":" in word:
        features.append(f"name {re.split('[=:]', word)[0].lower()}")
    return features


class Model(NamedTuple):
    """Weights of a trained chain; ``inside`` are words of letters that can carry on a span."""

    rows: dict[tuple[int, str], int]
    weights: np.ndarray
    moves: np.ndarray
    inside: frozenset[str]


class Runs(NamedTuple):
    """Runs of neighbouring words that may belong to a span: their words in a row, and each run's first place and size."""

    word: np.ndarray
    first: np.ndarray
    size: np.ndarray


def _runs(words: Words, codes: np.ndarray, known: Sequence[str], inside: frozenset[str]) -> Runs:
    spelled = np.fromiter((w.strip(_EDGE + "()[]").lower() in inside for w in known), bool, len(known))[codes]
    is_open = np.fromiter((bool(_OPEN.search(w)) for w in known), bool, len(known))[codes] | spelled
    # A name without digits may stand before such a word.
    is_open[:-1] |= spelled[1:] & (words.piece[1:] == words.piece[:-1])
    word = np.flatnonzero(is_open)
    new = np.ones(len(word), bool)
    new[1:] = (np.diff(word) > 1) | (np.diff(words.piece[word]) != 0)
    first = np.flatnonzero(new)
    return Runs(word, first, np.diff(np.append(first, len(word))))


def _neighbours(words: Words, place: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """The word at an offset from each place, and whether the line has one there."""
    near = np.clip(place + offset, 0, max(len(words.piece) - 1, 0))
    return near, (near == place + offset) & (words.piece[near] == words.piece[place])


def _scores(model: Model, words: Words, codes: np.ndarray, known: Sequence[str], runs: Runs) -> np.ndarray:
    """The score of every label for each word of the runs."""
    around = [_neighbours(words, runs.word, offset) for offset in _OFFSETS]
    needed, which = np.unique(np.concatenate([codes[near] for near, _ in around]), return_inverse=True)
    table = np.zeros((len(_OFFSETS), len(needed), len(LABELS)))
    for i, code in enumerate(needed.tolist()):
        features = word_features(known[code])
        for k, offset in enumerate(_OFFSETS):
            rows = [r for f in features if (r := model.rows.get((offset, f))) is not None]
            table[k, i] = np.add.reduce(model.weights[rows])
    total = np.zeros((len(runs.word), len(LABELS)))
    for k, (places, (_, there)) in enumerate(zip(which.reshape(len(_OFFSETS), -1), around)):
        total += table[k][places] * there[:, None]
    return total


def best_labels(scores: np.ndarray, moves: np.ndarray, runs: Runs) -> np.ndarray:
    """The labels with the highest total in each run, by Viterbi's algorithm; a run lies between outside words."""
    labels = np.zeros(len(scores), np.int64)
    if not len(scores):
        return labels
    order = np.argsort(-runs.size, kind="stable")
    first, size = runs.first[order], runs.size[order]
    active = np.searchsorted(-size, -np.arange(size[0]), "left")  # runs longer than each step
    came = np.zeros(scores.shape, np.int8)
    best = scores[first] + moves[0]
    for step in range(1, int(size[0])):
        n = active[step]
        paths = best[:n, :, None] + moves
        came[first[:n] + step] = paths.argmax(1)
        best[:n] = paths.max(1) + scores[first[:n] + step]
    label = (best + moves[:, 0]).argmax(1)
    for step in range(int(size[0]) - 1, -1, -1):
        n = active[step]
        place = first[:n] + step
        labels[place] = label[:n]
        label[:n] = came[place, label[:n]]
    return labels


def _allowed_moves() -> np.ndarray:
    """0 where one label may follow another, else a very low score: a later word follows a word of its kind."""
    moves = np.zeros((len(LABELS), len(LABELS)))
    for i, before in enumerate(LABELS):
        for j, after in enumerate(LABELS):
            if after.startswith("-") and before[1:] != after[1:]:
                moves[i, j] = _NEVER
    return moves


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis, keepdims=True))).squeeze(axis)


def train(examples: Iterable[str] = EXAMPLES, steps: int = 300, rate: float = 0.1, penalty: float = 0.02) -> Model:
    """Fit the chain to lines in which spans are marked ``{kind|text}``.

    Gradient steps on the penalised log-likelihood, all runs at once; forward
    and backward sums give each label's probability. The result depends on the
    examples alone.
    """
    texts, marks = [], []
    for line in examples:
        text, spans, at = "", [], 0
        for m in _MARKED.finditer(line):
            text += line[at : m.start()]
            spans.append((len(text.encode()), len((text + m[2]).encode()), m[1]))
            text, at = text + m[2], m.end()
        texts.append(text + line[at:])
        marks.append(spans)
    words = _SPLITTER.words(pa.array(texts, pa.string()))
    codes, raw = numbered(words)
    known = [w.decode() for w in raw]
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    gold = np.zeros(len(codes), np.int64)
    for row, spans in enumerate(marks):
        for start, end, kind in spans:
            inside = np.flatnonzero((words.row == row) & (words.end > offsets[row] + start) & (words.start < offsets[row] + end))
            gold[inside] = LABELS.index(f"-{kind}")
            gold[inside[0]] = LABELS.index(f"+{kind}")
    later = (gold > 0) & (gold % 2 == 0)
    marked = {known[c].strip(_EDGE + "()[]").lower() for c in codes[later] if not _OPEN.search(known[c])}
    runs = _runs(words, codes, known, frozenset(marked))

    rows: dict[tuple[int, str], int] = {}
    used = []
    for offset in _OFFSETS:
        near, there = _neighbours(words, runs.word, offset)
        for i in np.flatnonzero(there):
            used += [(i, rows.setdefault((offset, f), len(rows))) for f in word_features(known[codes[near[i]]])]
    seen = np.zeros((len(runs.word), len(rows)))
    seen[tuple(np.array(used).T)] = 1

    n, longest, k = len(runs.first), int(runs.size.max()), len(LABELS)
    place = np.minimum(runs.first[:, None] + np.arange(longest), len(runs.word) - 1)
    real = np.arange(longest) < runs.size[:, None]
    truth = gold[runs.word]
    wanted = np.eye(k)[truth]
    steps_taken = np.zeros((k, k))
    before = np.where(np.isin(np.arange(len(truth)), runs.first), 0, np.roll(truth, 1))
    np.add.at(steps_taken, (before, truth), 1)
    np.add.at(steps_taken, (truth[runs.first + runs.size - 1], 0), 1)

    fixed = _allowed_moves()
    weights, moves = np.zeros((len(rows), k)), np.zeros((k, k))
    averages = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
    for t in range(1, steps + 1):
        score, step = (seen @ weights)[place], moves + fixed
        forward, backward = np.zeros((longest, n, k)), np.zeros((longest, n, k))
        forward[0] = score[:, 0] + step[0]
        for i in range(1, longest):
            forward[i] = _log_sum(forward[i - 1][:, :, None] + step, 1) + score[:, i]
        backward[-1] = step[:, 0]
        for i in range(longest - 2, -1, -1):
            onward = _log_sum(step + (score[:, i + 1] + backward[i + 1])[:, None, :], 2)
            backward[i] = np.where(real[:, i + 1, None], onward, step[:, 0])
        whole = _log_sum(forward[0] + backward[0], 1)
        share = np.exp(forward + backward - whole[:, None]).transpose(1, 0, 2)[real]
        expected = np.zeros((k, k))
        expected[0] += np.exp(forward[0] + backward[0] - whole[:, None]).sum(0)
        for i in range(longest):
            if i:
                pair = forward[i - 1][:, :, None] + step + (score[:, i] + backward[i] - whole[:, None])[:, None, :]
                expected += np.exp(pair[real[:, i]]).sum(0)
            ends = runs.size == i + 1
            expected[:, 0] += np.exp(forward[i][ends] + backward[i][ends] - whole[ends, None]).sum(0)
        slopes = [seen.T @ (wanted - share) - penalty * weights, steps_taken - expected - penalty * moves]
        for value, slope, mean, square in zip((weights, moves), slopes, averages[::2], averages[1::2]):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return Model(rows, weights, moves + fixed, frozenset(marked))


_SPLITTER = Splitter(b" \t", b"\n\x0b\x0c\r")


def model_spans(model: Model, texts: pa.Array) -> Iterator[tuple[int, int, int, str]]:
    """``text, start, end, kind`` of the spans that the model finds, in characters and in order."""
    words = _SPLITTER.words(texts)
    codes, raw = numbered(words)
    known = [w.decode() for w in raw]
    runs = _runs(words, codes, known, model.inside)
    labels = best_labels(_scores(model, words, codes, known, runs), model.moves, runs)
    starts = np.flatnonzero(labels % 2 == 1)
    if not len(starts):
        return
    # A span ends before the next word that does not carry it on.
    closed = np.append(np.flatnonzero((labels == 0) | (labels % 2 == 1)), len(labels))
    new_run = np.append(runs.first, len(labels))
    ends = np.minimum(closed[np.searchsorted(closed, starts, "right")], new_run[np.searchsorted(new_run, starts, "right")])
    characters = np.cumsum((words.data & 0xC0) != 0x80)  # characters begun up to each byte
    text_start = _text_starts(texts)
    for first, last, label in zip(runs.word[starts].tolist(), runs.word[ends - 1].tolist(), labels[starts].tolist()):
        row = int(words.row[first])
        value = words.data[words.start[first] : words.end[last]].tobytes().decode().rstrip(_EDGE)
        # A name before the value, as in ``password=...``, is no part of it.
        named = _NAMED.match(value)
        lead = named.end() if named else 0
        before = int(characters[text_start[row] - 1]) if text_start[row] else 0
        start = int(characters[words.start[first]]) - 1 - before + lead
        if _is_possible(LABELS[label][1:], value[lead:]):
            yield row, start, start + len(value) - lead, LABELS[label][1:]


def _text_starts(texts: pa.Array) -> np.ndarray:
    """The byte at which each text of a block begins."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    return offsets - offsets[0]


def personal_data(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, whole texts searched.

    A span has a ``kind``, ``start`` and ``end`` in characters, and ``pattern``,
    true where a pattern found it. The model adds spans that touch none of these.
    Spans are in order of their start, then of ``KINDS``. A null or empty text
    has no spans; repeated rows are each searched; other columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[list[tuple[int, int, str, bool]]] = []
            for at, texts in blocks(batch.column(1)):
                spans += [[(*s, True) for s in pattern_spans(t)] if t else [] for t in texts.to_pylist()]
                by_pattern = {row: list(spans[at + row]) for row in range(len(texts))}
                for row, start, end, kind in model_spans(model, texts):
                    if all(end <= s[0] or s[1] <= start for s in by_pattern[row]):
                        spans[at + row].append((start, end, kind, False))
            rows = [
                [{"kind": k, "start": a, "end": b, "pattern": p} for a, b, k, p in sorted(s, key=lambda x: (x[0], KINDS.index(x[2])))]
                for s in spans
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _SPAN_TYPE)], names=["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, spans {SPANS}")


_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())])
)
