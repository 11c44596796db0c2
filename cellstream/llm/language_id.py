"""Language identification of whole texts, also of texts that mix languages.

Each word gets a score per language from the frequencies of its byte triples.  The script of the word
narrows the candidates: languages that are not written in it are out.  The Viterbi algorithm then
labels the words with the best sequence of languages, where each change of language costs a penalty,
so stray words don't split a sentence but a passage in another language becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellstream.llm.blocks import PUNCTUATION, Words, split_words, text_blocks
from cellstream.sources.tables import read_table

# First code points of scripts, in order; what lies between two entries belongs to the first.
SCRIPTS = [
    (0x0000, "common"), (0x0041, "latin"), (0x005B, "common"), (0x0061, "latin"), (0x007B, "common"), (0x00C0, "latin"),
    (0x0250, "common"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B80, "tamil"), (0x0C00, "telugu"),
    (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0E00, "thai"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "common"), (0x3040, "kana"), (0x3100, "common"), (0x3400, "han"),
    (0xA000, "common"), (0xAC00, "hangul"), (0xD7B0, "common"), (0xF900, "han"), (0xFB00, "common"), (0x20000, "han"), (0x32000, "common"),
]
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
COMMON = SCRIPT_NAMES.index("common")
TRIPLES = 1 << 16
SWITCH_PENALTY = 12.0
# The model is fitted on about so many labelled texts, chosen by a hash of their keys.
MAX_LABELLED = 20_000
# A language is a candidate for a script that at least this share of its words is written in.
SCRIPT_SHARE = 0.02


def word_scripts(words: Words) -> np.ndarray:
    """Script of the first character of each word."""
    padded = np.append(words.data, np.zeros(3, np.uint8)).astype(np.int64)
    a, b, c, d = (padded[words.starts + k] for k in range(4))
    low = lambda x: x & 0x3F
    two, three = ((a & 0x1F) << 6) | low(b), ((a & 0x0F) << 12) | (low(b) << 6) | low(c)
    four = ((a & 0x07) << 18) | (low(b) << 12) | (low(c) << 6) | low(d)
    point = np.select([a < 0x80, a < 0xE0, a < 0xF0], [a, two, three], four)
    return SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, point, "right") - 1]


def word_triples(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the byte triple around every byte of every word, and where each word's begin.  The
    word's edge counts as a space."""
    before, after = np.roll(words.data, 1).astype(np.int64), np.roll(words.data, -1).astype(np.int64)
    before[words.starts], after[words.ends - 1] = 32, 32
    change = np.zeros(len(words.data) + 1, np.int8)
    change[words.starts] += 1
    change[words.ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    bucket = (before * 0x9E3B + words.data.astype(np.int64) * 0x85EB + after * 0x27D5 + (before ^ after) * 0x101) % TRIPLES
    sizes = words.ends - words.starts
    return bucket[inside], np.cumsum(sizes) - sizes


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each row that makes the sum of scores less ``penalty`` per change largest."""
    total = scores.sum(0)
    best = int(total.argmax())
    gain = np.cumsum(scores - scores[:, best:best + 1], 0)
    lowest = np.minimum(np.minimum.accumulate(gain, 0), 0)
    # No stretch of words gains half a penalty by another label: then one label for all is best.
    if (gain - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    back = np.empty(scores.shape, np.int64)
    stay, state = np.arange(scores.shape[1]), scores[0].copy()
    for k in range(1, len(scores)):
        top = int(state.argmax())
        moves = state[top] - penalty > state
        back[k] = np.where(moves, top, stay)
        state = np.where(moves, state[top] - penalty, state) + scores[k]
    out = np.empty(len(scores), np.int64)
    out[-1] = state.argmax()
    for k in range(len(scores) - 1, 0, -1):
        out[k - 1] = back[k, out[k]]
    return out


@dataclass
class LanguageModel:
    """Languages, their log-probabilities per triple, and which are written in each script."""

    names: list[str]
    triples: np.ndarray
    candidates: np.ndarray
    penalty: float = SWITCH_PENALTY

    def label(self, column: pa.Array) -> tuple[list[str], list[float], list[list[dict]]]:
        """Language, confidence and spans of each text."""
        words = split_words(column, lower=True, gaps=PUNCTUATION)
        bucket, begins = word_triples(words)
        scores = np.add.reduceat(self.triples[bucket], begins, 0) if len(begins) else np.zeros((0, len(self.names)))
        scores = np.where(self.candidates[word_scripts(words)], scores, scores - 1e3)
        sizes = words.ends - words.starts
        langs, shares, spans = [], [], []
        for k, (i, j) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            if i == j or not self.names or not self._has_letter(words.data[words.offsets[k]:words.offsets[k + 1]], column[k]):
                langs.append("und")
                shares.append(0.0)
                spans.append([])
                continue
            labels = best_labels(scores[i:j], self.penalty)
            cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), j - i]
            weight = np.bincount(labels, sizes[i:j], len(self.names))
            top = int(weight.argmax())
            total = scores[i:j].sum(0)
            sure = 1 / np.exp(np.clip(total - total[top], -50, 50)).sum() if len(cuts) == 2 else 1.0
            langs.append(self.names[top])
            shares.append(float(min(1.0, sure * weight[top] / weight.sum())))
            spans.append([{"lang": self.names[labels[a]], "first_word": a, "n_words": b - a} for a, b in zip(cuts, cuts[1:])])
        return langs, shares, spans

    @staticmethod
    def _has_letter(data: np.ndarray, text: pa.Scalar) -> bool:
        return bool(((data >= 97) & (data <= 122)).any()) or any(c.isalpha() for c in text.as_py())


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count triples and scripts per language on the executors; one row per language comes back.

    Rows with a null text or language are left out."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[np.ndarray]] = {}
        for block in text_blocks(batches, text):
            words = split_words(block.column(text), lower=True, gaps=PUNCTUATION)
            bucket, begins = word_triples(words)
            names = block.column(lang).to_pylist()
            script, ends = word_scripts(words), np.append(begins, len(bucket))[words.bounds]
            for k, name in enumerate(names):
                triples, scripts = found.setdefault(name, [np.zeros(TRIPLES, np.int64), np.zeros(len(SCRIPT_NAMES), np.int64)])
                np.add.at(triples, bucket[ends[k]:ends[k + 1]], 1)
                scripts += np.bincount(script[words.bounds[k]:words.bounds[k + 1]], minlength=len(SCRIPT_NAMES))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *(pa.array([v[i].tobytes() for v in found.values()], pa.binary())
                                                                                for i in range(2))], ["lang", "triples", "scripts"])

    def total(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros(TRIPLES, np.int64), np.zeros(len(SCRIPT_NAMES), np.int64)]
        for some in rows:
            for triples, scripts in zip(some["triples"], some["scripts"]):
                sums[0] += np.frombuffer(triples, np.int64)
                sums[1] += np.frombuffer(scripts, np.int64)
        yield pd.DataFrame({"lang": [key[0]], "triples": [sums[0].tobytes()], "scripts": [sums[1].tobytes()]})

    schema = "lang string, triples binary, scripts binary"
    labelled = labelled.select(text, F.col(lang).alias(lang)).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = labelled.mapInArrow(count, schema).groupBy("lang").applyInPandas(total, schema).collect()
    rows.sort(key=lambda r: r.lang)
    counts = np.array([np.frombuffer(r.triples, np.int64) for r in rows]).reshape(len(rows), TRIPLES) + 0.5
    scripts = np.array([np.frombuffer(r.scripts, np.int64) for r in rows]).reshape(len(rows), len(SCRIPT_NAMES))
    candidates = (scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)).T
    candidates[COMMON] = True
    candidates[~candidates.any(1)] = True  # a script of no known language rules out none
    return LanguageModel([r.lang for r in rows], np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32).copy(), candidates)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``lang_pred``, ``score`` (share of the text in that language, less where the choice
    is unsure) and ``spans`` of every row.  A null text, or one without a letter, is ``und`` with
    score 0 and no spans.  Words are runs of letters and digits."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            langs, scores, spans = shared.value.label(block.column(text))
            yield pa.RecordBatch.from_arrays([block.column(key), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, span)],
                                             [key, "lang_pred", "score", "spans"])

    rows = docs.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, lang_pred string, score double, "
                                "spans array<struct<lang: string, first_word: int, n_words: int>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of those that name their language."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labelled = docs.where(~held_out & F.col("lang").isNotNull())
    share = min(1.0, MAX_LABELLED / max(1, labelled.count()))
    model = fit_languages(labelled.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
