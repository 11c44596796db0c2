"""Log-probabilities of texts by a small causal self-attention model over subword ids.

The model is trained in numpy on every window of the training texts: first on the driver on a bounded
draw of them, then on all of them in ``TURNS`` turns.  In each turn all tasks go on from the same
weights with their own windows, and the mean of their weights starts the next turn.

To score a text, the model reads windows of ``CONTEXT`` ids that overlap: the first ``OVERLAP`` ids of a window only serve as context, except in a text's first window,
so each id is scored once.  All windows of a block of texts go through masked attention in batches.
The next id is predicted in two steps, first its class, then the id within the class.

A word's ids don't tell where it ends, nor how it is written: ``next,`` has those of ``next ,`` and ``É`` those of
``é``.  So the model knows two symbols for each id, one within a word and one at its end, and a share of the
probability is set aside for words that are written otherwise.

The probability of a word is a mixture of this product and of the word's share in the whole training corpus.  The counts of the most frequent words are sent to every task; those of all
others are joined.
"""

from __future__ import annotations

import copy
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.llm.blocks import SPACE, split_words, text_blocks, text_bytes, word_spans
from cellstream.llm.bpe import encoder, vocabulary_path
from cellstream.llm.fast_bpe import fast_encoder
from cellstream.session import arrow_batches, materialize
from cellstream.sources.tables import read_table

CONTEXT, OVERLAP, WIDTH, CLASS_SIZE = 32, 8, 16, 64
MAX_IDS = 4095
# The first steps, on the driver, and about how many windows they draw from.
FIRST_WINDOWS, STEPS, STEP_WINDOWS, RATE = 1 << 16, 1_500, 48, 4e-3
# The turns over all windows; the weights are averaged in so many parts.
TURNS, TURN_WINDOWS, TURN_RATE, WEIGHT_PARTS = 4, 256, 1e-3, 64
BLOCK_IDS_BYTES = 1 << 19
FREQUENT_WORDS, COUNT_SHARE = 1 << 16, 0.75
HELD_WORDS = 1 << 20
TABLE_WORDS = 200_000
# Whole texts go to Python, and their ids too, in batches of so many.
BATCH_ROWS = 1000
# So many rows of scores over a class are held at a time, which keeps them in the processor's cache.
STEP_ROWS = 1024
SCORE_WINDOWS, SCORE_BYTES = 256, 1 << 19
START = 0
FOLD = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# All but printable ASCII and the small Latin letters, which the tokenizer leaves as they are.
UNUSUAL = re.compile("[^ -~%s]" % "".join(c for c in map(chr, range(0xa1, 0x250)) if c.islower() and c.lower() == c == unicodedata.normalize("NFC", c)))


class SubwordModel:
    """One layer of causal self-attention with a two-step output.

    Ids are numbered by frequency from 1; 0 stands for the start of a text as an input and for any
    unlisted id as an output, whose probability is shared by all ids of the vocabulary."""

    def __init__(self, ids: np.ndarray, n_vocabulary: int, seed: int = 1):
        random = np.random.default_rng(seed)
        self.rest = max(1, n_vocabulary - len(ids))
        self.number = np.zeros(n_vocabulary + 1, np.int64)
        self.number[ids] = np.arange(1, len(ids) + 1)
        size = -(-(len(ids) + 1) // CLASS_SIZE) * CLASS_SIZE
        d = WIDTH
        shapes = {"embed": (size, d), "place": (CONTEXT, d), "attend": (d, 3 * d), "join": (d, d), "widen": (d, 2 * d), "narrow": (2 * d, d),
                  "classes": (d, size // CLASS_SIZE), "class_bias": (size // CLASS_SIZE,), "out": (size // CLASS_SIZE, d, CLASS_SIZE),
                  "out_bias": (size // CLASS_SIZE, CLASS_SIZE)}
        self.weights = {k: (random.normal(0, 0.3 if k == "embed" else d ** -0.5, s) * (0 if "bias" in k else 1)).astype(np.float32) for k, s in shapes.items()}
        self.weights["out_bias"].reshape(-1)[len(ids) + 1:] = -30  # padding of the last class
        self.mask = np.tri(CONTEXT, dtype=np.float32)  # a position sees itself and what came before

    def attention(self) -> tuple[np.ndarray, np.ndarray]:
        """What makes scores of two inputs, and what turns their weighted mean into a part of the state.

        Both are products of two weight matrices, taken once instead of for every position."""
        query, key, value = np.split(self.weights["attend"], 3, -1)
        return query @ key.T * np.float32(WIDTH ** -0.5), value @ self.weights["join"]

    def hidden(self, inputs: np.ndarray, skip: int = 0) -> tuple[np.ndarray, tuple]:
        """State after each position of the windows ``inputs``, and what the gradient needs.

        The first ``skip`` positions only serve as context and get no state."""
        w = self.weights
        meet, carry = self.attention()
        x = w["embed"].take(inputs.ravel(), 0).reshape(len(inputs), -1)
        x += w["place"].ravel()
        x = x.reshape(*inputs.shape, WIDTH)
        asks = x[:, skip:] @ meet
        share = asks @ np.ascontiguousarray(x.transpose(0, 2, 1))
        np.exp(share, out=share)  # the trained weights keep all exponents small
        share *= self.mask[skip:]
        total = (share.reshape(-1, CONTEXT) @ np.ones(CONTEXT, share.dtype)).reshape(*share.shape[:2], 1)
        seen = share @ x
        seen /= total
        middle = seen @ carry
        middle += x[:, skip:]
        wide = middle @ w["widen"]
        np.maximum(wide, 0, out=wide)
        state = wide @ w["narrow"]
        state += middle
        return state, (x, asks, share, total, seen, middle, wide)

    def log_probabilities(self, state: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target; with ``slopes`` also fills in the gradients of the
        output weights and returns that of the states."""
        w, d, n_classes = self.weights, WIDTH, len(self.weights["out"])
        order = np.argsort(targets.astype(np.min_scalar_type(n_classes * CLASS_SIZE)), kind="stable")
        targets = targets[order]
        cuts = np.searchsorted(targets, np.arange(n_classes + 1) * CLASS_SIZE)
        there = np.flatnonzero(np.diff(cuts))
        # A last column of ones takes the biases along in each product.
        own = np.ones((len(targets), d + 1), state.dtype)
        own[:, :d] = state.take(order, 0)
        classes = np.concatenate((w["classes"], w["class_bias"][None]))
        out = np.concatenate((w["out"], w["out_bias"][:, None]), 1)
        right = out.transpose(0, 2, 1).reshape(-1, d + 1).take(targets, 0)
        right += np.repeat(classes.T, np.diff(cuts), 0)
        found = np.einsum("nd,nd->n", own, right)
        back = None
        if slopes is not None:
            back = -right[:, :d]
            class_slopes, out_slopes = np.zeros_like(classes), np.zeros_like(out)
            first = np.flatnonzero(np.diff(targets, prepend=-1))
            met = targets[first]
            out_slopes[met // CLASS_SIZE, :, met % CLASS_SIZE] = -np.add.reduceat(own, first)
            class_slopes[:] = out_slopes.sum(-1).T
        ones = np.ones(max(n_classes, CLASS_SIZE), state.dtype)
        steps = [(slice(at, at + STEP_ROWS), classes, None) for at in range(0, len(targets), STEP_ROWS)]
        steps += [(slice(at, min(at + STEP_ROWS, cuts[c + 1])), out[c], c) for c in there for at in range(cuts[c], cuts[c + 1], STEP_ROWS)]
        totals = np.ones((2, len(targets)), state.dtype)
        for rows, weights, c in steps:
            inner = own[rows] @ weights
            np.exp(inner, out=inner)
            total = totals[int(c is None), rows] = inner @ ones[:inner.shape[1]]
            if slopes is not None:
                inner /= total[:, None]
                into = class_slopes if c is None else out_slopes[c]
                into += own[rows].T @ inner
                back[rows] += inner @ weights[:d].T
        found -= np.log(totals).sum(0)
        result = np.empty_like(found)
        result[order] = found
        if slopes is not None:
            slopes["classes"], slopes["class_bias"], slopes["out"], slopes["out_bias"] = class_slopes[:d], class_slopes[d], out_slopes[:, :d], out_slopes[:, d]
            sorted_back, back = back, np.empty_like(back)
            back[order] = sorted_back
        return result, back

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> tuple[float, dict]:
        """Mean loss over the counted positions and its gradient for every weight."""
        w, scale = self.weights, np.float32(WIDTH ** -0.5)
        state, (x, asks, share, total, seen, middle, wide) = self.hidden(inputs)
        meet, carry = self.attention()
        query, key, value = np.split(w["attend"], 3, -1)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        slopes: dict = {}
        at = np.flatnonzero(counted)
        found, back = self.log_probabilities(flat(state).take(at, 0), targets.ravel()[at], slopes)
        slope = np.zeros_like(state)
        flat(slope)[at] = back
        slopes["narrow"] = flat(wide).T @ flat(slope)
        d_wide = slope @ w["narrow"].T
        d_wide *= wide > 0
        slopes["widen"] = flat(middle).T @ flat(d_wide)
        d_middle = d_wide @ w["widen"].T
        d_middle += slope
        d_carry = flat(seen).T @ flat(d_middle)
        slopes["join"] = value.T @ d_carry
        d_seen = d_middle @ carry.T
        share /= total
        d_share = d_seen @ np.ascontiguousarray(x.transpose(0, 2, 1))
        d_share -= np.einsum("wid,wid->wi", d_seen, seen)[..., None]
        d_share *= share
        d_asks = d_share @ x
        d_meet = flat(x).T @ flat(d_asks) * scale
        slopes["attend"] = np.concatenate((d_meet @ key, d_meet.T @ query, d_carry @ w["join"].T), -1)
        d_x = d_middle
        d_x += d_asks @ meet.T
        d_x += d_share.transpose(0, 2, 1) @ asks
        d_x += share.transpose(0, 2, 1) @ d_seen
        slopes["place"] = d_x.sum(0)
        slopes["embed"] = np.zeros_like(w["embed"])
        order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
        held = inputs.ravel()[order]
        first = np.flatnonzero(np.diff(held, prepend=-1))
        slopes["embed"][held[first]] = np.add.reduceat(flat(d_x).take(order, 0), first)
        return -float(found.mean()), {key: s / len(found) for key, s in slopes.items()}

    def train(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray, steps: int = STEPS, seed: int = 1) -> list[float]:
        """Take ``steps`` steps on random batches of the windows."""
        random, losses, adam = np.random.default_rng(seed), [], Adam(self)
        for step in range(1, steps + 1 if len(inputs) else 1):
            some = random.integers(0, len(inputs), STEP_WINDOWS)
            losses.append(adam.step(inputs[some], targets[some], counted[some], RATE * min(1, step / 100) * (1 - 0.9 * step / steps)))
        return losses

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_weights(self, flat: np.ndarray) -> None:
        cuts = np.cumsum([w.size for w in self.weights.values()])[:-1]
        self.weights = {k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(self.weights.items(), np.split(flat, cuts))}

    def score(self, ids: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of every id of the texts, in a row."""
        inputs, targets, counted, order = windows(ids)
        place = np.zeros(counted.shape, np.int64)
        place[counted] = order
        out = np.empty(len(order), np.float32)
        begins = counted[:, 0] if len(counted) else np.zeros(0, bool)
        for skip, chosen in (0, np.flatnonzero(begins)), (OVERLAP, np.flatnonzero(~begins)):
            for at in range(0, len(chosen), SCORE_WINDOWS):
                rows = chosen[at:at + SCORE_WINDOWS]
                state, _ = self.hidden(inputs[rows], skip)
                own = np.flatnonzero(counted[rows, skip:])
                found, _ = self.log_probabilities(state.reshape(-1, WIDTH).take(own, 0), targets[rows, skip:].ravel()[own])
                out[place[rows, skip:].ravel()[own]] = found
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int64)
        out[flat == 0] -= np.log(self.rest)
        return out


class Adam:
    """Steps of gradient descent with a mean and a scale kept for every weight."""

    def __init__(self, model: SubwordModel):
        self.model, self.steps = model, 0
        self.speed, self.energy = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))

    def step(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray, rate: float) -> float:
        """Change the weights by one batch of windows and return its loss."""
        loss, slopes = self.model.gradients(inputs, targets, counted)
        self.steps += 1
        for key, slope in slopes.items():
            speed, energy = self.speed[key], self.energy[key]
            speed += 0.1 * (slope - speed)
            energy += 0.01 * (slope ** 2 - energy)
            self.model.weights[key] -= (rate * speed / (1 - 0.9 ** self.steps) / (np.sqrt(energy / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)
        return loss


def windows(ids: list[np.ndarray], overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into overlapping windows: inputs, targets, which positions count, and for those the
    place of the target in the joined texts."""
    sizes = np.array([len(x) for x in ids], np.int64)
    stride = CONTEXT - overlap
    number = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - CONTEXT) // stride)), 0)
    text = np.repeat(np.arange(len(ids)), number)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * stride
    offset = (np.cumsum(sizes) - sizes)[text] + begin
    joined = np.concatenate(([START], *ids, np.full(CONTEXT, START)))
    there = np.arange(CONTEXT) < (sizes[text] - begin)[:, None]
    runs = np.lib.stride_tricks.sliding_window_view(joined, CONTEXT)
    inputs, targets = runs[offset] * there, runs[offset + 1] * there
    inputs[begin == 0, 0] = START
    counted = there.copy()
    counted[begin > 0, :overlap] = False
    return inputs, targets, counted, (offset[:, None] + np.arange(CONTEXT))[counted]


class WordTable:
    """Symbols of words given as bytes and how these are written, remembered for up to ``TABLE_WORDS`` words.

    A symbol is an id, plus ``n_tokens`` if it is the last of its word; the end of a text is ``2 * n_tokens``
    and counts as an empty word."""

    def __init__(self, path: str):
        self.encoder = fast_encoder(path)
        self.n_tokens = len(self.encoder.exact.vocabulary.tokens)
        self.clear()

    def clear(self) -> None:
        self.numbers = {b"": 0}
        self.symbols, self.sizes, self.begins = np.array([2 * self.n_tokens]), np.ones(1, np.int64), np.zeros(1, np.int64)
        self.forms, self.hashes = np.zeros(1), np.zeros(1, np.int64)

    def learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        symbols, sizes = self.encoder.encode_words(texts)
        symbols[np.cumsum(sizes)[sizes > 0] - 1] += self.n_tokens
        forms = [0.0 if n and (w.isascii() or not UNUSUAL.search(w)) else rewriting(w) for w, n in zip(texts, sizes.tolist())]
        self.numbers.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words))))
        hashes = split_words(pa.array(texts), lower=True).hashes.view(np.int64)
        self.symbols, self.sizes, self.forms, self.hashes = map(np.concatenate, (
            (self.symbols, symbols), (self.sizes, sizes), (self.forms, forms), (self.hashes, hashes)))
        self.begins = np.cumsum(self.sizes) - self.sizes

    def read(self, texts: pa.ListArray | list[list[bytes]]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of every text, and for every word, the end of each text included, the number of its
        symbols, its ``rewriting`` and its hash with A-Z as a-z."""
        if isinstance(texts, list):
            texts = pa.array(texts, pa.list_(pa.large_binary()))
        # Only the different words of the texts become Python objects.
        coded = texts.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.numbers) + len(words) > TABLE_WORDS:
            self.clear()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        new = numbers < 0
        if new.any():
            numbers[new] = len(self.sizes) + np.arange(new.sum())
            self.learn(words[new].tolist())
        stops = np.cumsum(np.diff(texts.offsets) + 1)
        at = np.zeros(stops[-1], np.int64)
        spoken = np.ones(len(at), bool)
        spoken[stops - 1] = False
        at[spoken] = numbers[coded.indices]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        symbols = self.symbols[np.arange(sizes.sum()) + np.repeat(self.begins[at] - ends + sizes, sizes)]
        return np.split(symbols, ends[stops[:-1] - 1]), sizes, self.forms[at], self.hashes[at]


def rewriting(word: str) -> float:
    """0 if a word is written as its ids say, else the log-probability of this form among all others.

    The tokenizer folds letters beyond A-Z and composes them, and drops some characters altogether."""
    text = word.translate(FOLD)
    folded = unicodedata.normalize("NFC", text).lower()
    if text.isprintable() and folded == text:
        return 0.0
    return -sum(np.log(4 if c.isprintable() else 64) for c in text if c > "\x7f" or not c.isprintable())


def text_words(column: pa.Array) -> pa.ListArray:
    """The words of every text, as bytes; a null text has none."""
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets)
    stops = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(stops), pa.py_buffer(data[~SPACE[data]])])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), words)


@dataclass
class CorpusCounts:
    """Word counts of the training texts: their number and sum, and the most frequent ones."""

    total: int
    distinct: int
    ends: int
    words: np.ndarray
    counts: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of words, 0 for those that are not among the frequent ones."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.counts[at], 0)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash) and ``count`` over all texts; A-Z count as a-z."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> pa.RecordBatch:
            words, counts = map(np.concatenate, zip(*held))
            words, at = np.unique(words, return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bincount(at, counts, len(words)).astype(np.int64))], ["word", "count"])

        for block in text_blocks(batches, text):
            # Each block's words are counted at once, so only different ones are held.
            held.append(np.unique(split_words(block.column(text), lower=True).hashes.view(np.int64), return_counts=True))
            if sum(len(words) for words, _ in held) > HELD_WORDS:
                yield summed()
                held.clear()
        if held:
            yield summed()

    return docs.select(text).mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def training_ids(training: DataFrame, path: str, key: str, text: str) -> DataFrame:
    """Symbols of every whole text as bytes in ``ids``, and the ``turn`` in which it is learned.

    Some rows also hold the number of ``words`` in the texts around them, and of those ``rewritten``, not
    written as their ids say."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(path)  # a task's own, so that none stays in an idle worker
        for block in text_blocks(batches, text):
            words = text_words(block.column(text))
            symbols, _, forms, _ = table.read(words)
            found = [i.astype(np.min_scalar_type(2 * table.n_tokens)).tobytes() for i in symbols]
            counts = len(words.values), int((forms < 0).sum())
            yield pa.RecordBatch.from_arrays([block.column("turn"), pa.array(found, pa.binary()), *(pa.array([n, *[None] * (len(found) - 1)], pa.int64()) for n in counts)],
                                             ["turn", "ids", "words", "rewritten"])

    turn = F.pmod(F.xxhash64(F.lit("turn"), key), F.lit(TURNS)).cast("int").alias("turn")
    return materialize(training.select(turn, text).mapInArrow(run, "turn int, ids binary, words long, rewritten long"), "training-ids")


def train_model(stored: DataFrame, last: int) -> tuple[SubwordModel, int]:
    """A model trained on all texts of ``training_ids``, whose ends are the symbol ``last``, and the number
    of windows that it learned from after the first steps."""
    spark, kind = stored.sparkSession, np.min_scalar_type(last)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(last + 1, np.int64)
        for block in text_blocks(batches, "ids", BLOCK_IDS_BYTES):
            total += np.bincount(np.frombuffer(b"".join(block.column("ids").to_pylist()), kind), minlength=last + 1)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["id", "n"])

    found = stored.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values("id")
    usual = np.zeros(last + 1, np.int64)
    usual[found["id"].to_numpy(np.int64)] = found["n"]
    model = SubwordModel(np.argsort(-usual, kind="stable")[:min(MAX_IDS, int((usual > 0).sum()))], last + 1)
    number = spark.sparkContext.broadcast(model.number)
    # A text has at most one window more than its ids fill.
    share = min(1.0, FIRST_WINDOWS / max(1, int(usual.sum()) // CONTEXT + int(usual[last])))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for block in text_blocks(batches, "ids", BLOCK_IDS_BYTES):
            yield windows([number.value[np.frombuffer(i, kind)] for i in block.column("ids").to_pylist()], overlap=0)[:3]

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(TaskContext.get().partitionId())
        for parts in cut(batches):
            some = random.random(len(parts[0])) < share
            yield pa.RecordBatch.from_arrays([pa.array([p[some].astype(np.int16).tobytes()]) for p in parts], ["inputs", "targets", "counted"])

    drawn = stored.select("ids").mapInArrow(draw, "inputs binary, targets binary, counted binary").collect()
    inputs, targets, counted = (np.frombuffer(b"".join(r[i] for r in drawn), np.int16).reshape(-1, CONTEXT).astype(np.int64) for i in range(3))
    model.train(inputs, targets, counted > 0)
    learned = 0
    for turn in range(TURNS):
        start = spark.sparkContext.broadcast(model)

        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, n = copy.deepcopy(start.value), 0
            adam, random = Adam(own), np.random.default_rng(turn)
            for parts in cut(batches):
                order = random.permutation(len(parts[0]))
                for at in range(0, len(order), TURN_WINDOWS):
                    some = order[at:at + TURN_WINDOWS]
                    adam.step(*(p[some] for p in parts), TURN_RATE * min(1, (adam.steps + 1) / 100) * (1 - turn / TURNS))
                n += len(order)
            if n:
                flat = np.array_split(own.flat_weights(), WEIGHT_PARTS)
                yield pa.RecordBatch.from_arrays([pa.array(range(WEIGHT_PARTS), pa.int32()), pa.array([n] * WEIGHT_PARTS), pa.array([f.tobytes() for f in flat])],
                                                 ["part", "n", "weights"])

        def mean(rows: pa.Table) -> pa.Table:
            n = rows.column("n").to_numpy()
            total = sum(k * np.frombuffer(w.as_py(), np.float32).astype(np.float64) for k, w in zip(n, rows.column("weights")))
            return pa.table({"part": rows.column("part")[:1], "n": [int(n.sum())], "weights": [(total / n.sum()).astype(np.float32).tobytes()]})

        schema = "part int, n long, weights binary"
        parts = stored.where(F.col("turn") == turn).select("ids").mapInArrow(learn, schema).groupBy("part").applyInArrow(mean, schema).collect()
        if parts:
            model.set_weights(np.frombuffer(b"".join(r["weights"] for r in sorted(parts)), np.float32))
            learned += parts[0]["n"]
    return model, learned


def score_texts(docs: DataFrame, training: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10-probabilities of all texts, by the model and by plain word frequencies.

    Both learn from all of ``training``.  A text's tokens are its words and one end.  Returns the key, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (add-one frequencies)
    and ``score``.  A null text has only its end.  Repeated rows are scored one by one."""
    spark = docs.sparkSession
    docs = docs.select(key, text)
    with arrow_batches(spark, BATCH_ROWS):
        counts = materialize(count_words(training, text), "word-counts")
    ends = training.count()
    words, total = counts.agg(F.count("*"), F.sum("count")).first()
    # About as many words as asked are above this count, so the driver gets no more than these.
    least = counts.agg(F.percentile_approx("count", max(0.0, 1 - FREQUENT_WORDS / max(1, words)), 1_000_000)).first()[0]
    frequent = counts.where(F.col("count") > (least or 0)).toPandas().sort_values("word")
    corpus = CorpusCounts((total or 0) + ends, words + (ends > 0), ends, frequent["word"].to_numpy(np.int64), frequent["count"].to_numpy(np.int64))

    n_tokens = len(encoder(path).vocabulary.tokens)
    with arrow_batches(spark, BATCH_ROWS):
        stored = training_ids(training, path, key, text)
        model, _ = train_model(stored, 2 * n_tokens)
    spoken, rewritten = (n or 0 for n in stored.agg(F.sum("words"), F.sum("rewritten")).first())
    shared = spark.sparkContext.broadcast((model, corpus, (rewritten + 0.5) / (spoken + 1)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, corpus, others = shared.value
        table = WordTable(path)
        scale = max(1, corpus.total)
        for block in text_blocks(batches, text, SCORE_BYTES):
            texts = text_words(block.column(text))
            n, n_words = len(texts), np.diff(texts.offsets).astype(np.int64)
            row = np.repeat(np.arange(n), n_words)
            symbols, sizes, forms, hashes = table.read(texts)
            spoken = np.ones(len(sizes), bool)
            spoken[np.cumsum(n_words + 1) - 1] = False
            hashes = hashes[spoken]
            seen = corpus.of(hashes)
            scores = np.concatenate(([0], np.cumsum(model.score([model.number[i] for i in symbols]), dtype=np.float64)))
            stops = np.cumsum(sizes)
            word_scores = scores[stops] - scores[stops - sizes]
            word_scores += np.where(forms < 0, np.log(others) + forms, np.log1p(-others)) * spoken
            ends, word_scores = np.exp(word_scores[~spoken]), word_scores[spoken]
            mixed = np.log10(COUNT_SHARE * seen / scale + (1 - COUNT_SHARE) * np.exp(word_scores) + 1e-300)
            rare = seen == 0
            base = np.log10((seen + 1) / (scale + corpus.distinct + 1))
            stops = pa.array(np.concatenate(([0], np.cumsum(np.bincount(row[rare], minlength=n)))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                block.column(key), pa.array(n_words + 1), pa.array(np.bincount(row[~rare], minlength=n) + int(corpus.ends > 0)),
                pa.array(np.bincount(row[~rare], base[~rare], n) + np.log10((corpus.ends + 1) / (scale + corpus.distinct + 1))),
                pa.array(np.bincount(row[~rare], mixed[~rare], n) + np.log10(COUNT_SHARE * corpus.ends / scale + (1 - COUNT_SHARE) * ends)),
                pa.ListArray.from_arrays(stops, pa.array(hashes[rare])), pa.ListArray.from_arrays(stops, pa.array(word_scores[rare].astype(np.float32)))],
                ["key", "n_tokens", "n_frequent", "frequent_base", "frequent_score", "rare", "rare_scores"])

    kind = docs.schema[key].dataType.simpleString()
    scored = docs.mapInArrow(run, f"key {kind}, n_tokens long, n_frequent long, frequent_base double, frequent_score double, "
                                  "rare array<long>, rare_scores array<float>")
    with arrow_batches(spark, BATCH_ROWS):
        rows = materialize(scored.withColumn("slot", F.monotonically_increasing_id()), "text-scores")
    rare = rows.select("slot", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("rare_scores").alias("by_ids")))).join(counts, "word", "left")
    times, tokens = F.coalesce("count", F.lit(0)), max(1, corpus.total)
    mixed = COUNT_SHARE * times / F.lit(float(tokens)) + (1 - COUNT_SHARE) * F.exp("by_ids") + F.lit(1e-300)
    sums = rare.groupBy("slot").agg(F.sum(F.log10((times + 1) / F.lit(float(tokens + corpus.distinct + 1)))).alias("rare_base"),
                                   F.sum(F.log10(mixed)).alias("rare_score"), F.count("count").alias("n_rare"))
    both = lambda one, other: F.col(one) + F.coalesce(other, F.lit(0))
    return rows.select("slot", "key", "n_tokens", "n_frequent", "frequent_base", "frequent_score").join(sums, "slot", "left").select(
        F.col("key").alias(key), "n_tokens", both("n_frequent", "n_rare").alias("n_known"), F.lit(corpus.total).cast("long").alias("train_tokens"),
        both("frequent_base", "rare_base").alias("base_score"), both("frequent_score", "rare_score").alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with models that learn from six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(docs, docs.where(~held_out), vocabulary_path())
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
