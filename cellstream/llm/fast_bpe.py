"""Encoding with a vocabulary that marks word ends, by the compiled encoder of tiktoken.

tiktoken has no word ends, so each piece gets a space as its last byte, and the token ``a`` at a word's end
is the pair of ``a`` and that space.  These pairs rank before all merges, so they are formed first, and every
later merge is that of the vocabulary.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken

from cellstream.llm.bpe import Encoder

# Only texts beyond these letters need normalising, or splitting by the tokenizer's own rules.
BEYOND_LATIN = re.compile("[^\x00-ɏ]")


class FastEncoder:
    """Gives the ids of ``Encoder`` at a fraction of its cost, and leaves rare texts to it."""

    def __init__(self, path: str):
        self.exact = Encoder(path)
        vocabulary = self.exact.vocabulary
        ranks = {bytes([b]): int(i) for b, i in enumerate(vocabulary.inner)}
        ranks |= {bytes([b, 32]): int(i) for b, i in enumerate(vocabulary.last)}
        spelled = dict(zip(ranks.values(), ranks))
        # Merges in the order of their ranks: both parts of each are spelled before it.
        pairs = vocabulary.pairs[np.argsort(vocabulary.ranks)]
        for left, right, merged in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), vocabulary.merged.tolist()):
            spelled[merged] = spelled[left] + spelled[right]
            ranks[spelled[merged]] = merged
        self.fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        # Contractions, single digits and runs of symbols are pieces; what is left between them are letters.
        self.apart = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        return [self._encode(text) if text else b"" for text in texts]

    def _encode(self, text: str) -> bytes:
        if "<|" in text or not text.isascii() and BEYOND_LATIN.search(text):
            return self.exact.encode([text])[0]
        pieces = Encoder.words(self.apart.sub(r" \g<0> ", text.lower()))
        if not pieces:
            return b""
        return self.fast.encode_to_numpy(" ".join(pieces) + " ", disallowed_special=()).astype("<u4", copy=False).tobytes()

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids that ``Vocabulary.encode_words`` gives, all in a row, and the number of each word's ids.

        No word may hold white space."""
        plain = np.array([w.isprintable() and "<|" not in w and (w.isascii() or not BEYOND_LATIN.search(w)) for w in words], bool)
        if not plain.all():
            found = self.exact.vocabulary.encode_words([w for w, p in zip(words, plain) if not p])
            sizes = np.empty(len(words), np.int64)
            sizes[~plain] = [len(f) // 4 for f in found]
            ids, sizes[plain] = self.encode_words([w for w, p in zip(words, plain) if p])
            out = np.empty(sizes.sum(), np.int64)
            own = np.repeat(plain, sizes)
            out[own], out[~own] = ids, np.frombuffer(b"".join(found), "<u4")
            return out, sizes
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # No plain word holds a zero byte, so it stands for the end of a word here.
        pieces = self.apart.sub(r" \g<0> ", "\n".join(words).lower()).replace("\n", " \0 ").split()
        ids = self.fast.encode_to_numpy(" ".join(pieces) + " \0 ", disallowed_special=()).astype(np.int64)
        end = ids == self.exact.vocabulary.last[0]
        return ids[~end], np.diff(np.flatnonzero(end), prepend=-1) - 1


@lru_cache(maxsize=2)
def fast_encoder(path: str) -> FastEncoder:
    """One encoder per Python worker."""
    return FastEncoder(path)
