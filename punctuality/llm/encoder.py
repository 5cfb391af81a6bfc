"""Encoding many texts with one tokenizer inside a Spark task."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts encoded at once: more share more words, and take more memory.
TEXTS = 4000

#: Latin letters, then perhaps ASCII signs but the apostrophe, which a splitter of words parts from them.
_PLAIN_WORD = re.compile(r"([A-Za-z\u00c0-\u024f]+)([!-&(-/:-@\[-`{-~]*)")


class BatchEncoder:
    """Texts to token ids as little-endian unsigned integers.

    With ``by_word`` every distinct word (between ASCII spaces) of a batch is
    encoded once, and plain words of Latin letters go straight to the
    tokenizer's model.  That gives the ids of the whole text only where the
    tokenizer drops white space and parts letters from other signs, so leave it
    off for vocabularies whose tokens carry their leading space.
    """

    def __init__(self, tokenizer_file: str, by_word: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = id_type(self.tokenizer.get_vocab_size(with_added_tokens=True))
        self.code = self.dtype.char
        self.by_word = by_word
        self.letters = self._letters() if by_word else {}

    def _letters(self) -> dict[int, str]:
        """What the tokenizer's normaliser and splitter make of each letter that they leave a single piece."""
        found = {}
        for code in (*range(65, 91), *range(97, 123), *range(0xC0, 0x250)):
            normal = self.tokenizer.normalizer.normalize_str(chr(code)) if self.tokenizer.normalizer else chr(code)
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
            found[code] = pieces[0][0] if len(pieces) == 1 and normal.isalpha() else " "
        return found

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        found, other, split = [b""] * len(words), [], self.tokenizer.model.tokenize
        signs = {"": b""}
        for at, word in enumerate(words):
            plain = _PLAIN_WORD.fullmatch(word)
            letters = plain[1].translate(self.letters) if plain else " "
            if " " in letters:
                other.append(at)
                continue
            if plain[2] not in signs:
                signs[plain[2]] = self._encode([plain[2]])[0]
            found[at] = array(self.code, [t.id for t in split(letters)]).tobytes() + signs[plain[2]]
        for at, ids in zip(other, self._encode([words[at] for at in other]), strict=True):
            found[at] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts and ends; a null text has none."""
        ids, places = [np.empty(0, self.dtype)], [np.zeros(1, np.int64)]
        for at in range(0, len(texts), TEXTS):
            own, ends = self._encode_some(texts.slice(at, TEXTS).fill_null(""))
            ids.append(own.copy())
            places.append(ends[1:] + places[-1][-1])
        pa.default_memory_pool().release_unused()  # Spark's JVM needs the room between batches
        return np.concatenate(ids), np.concatenate(places)

    def _encode_some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.by_word:
            words = pc.split_pattern(texts, " ")
            distinct = words.flatten().dictionary_encode()
            codes = pa.array(self._encode_words(distinct.dictionary.to_pylist()), pa.binary()).take(distinct.indices)
            starts = words.offsets.to_numpy() - words.offsets[0].as_py()
        else:
            codes = pa.array(self._encode(texts.to_pylist()), pa.binary())
            starts = np.arange(len(texts) + 1)
        _, offsets, data = codes.buffers()
        places = np.frombuffer(offsets, np.int32, len(codes) + 1)[starts] // self.dtype.itemsize
        return np.frombuffer(data or b"", self.dtype, int(places[-1])), places.astype(np.int64)


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_file: str, by_word: bool) -> BatchEncoder:
    """One encoder for all tasks that a worker process runs, so that its file is read once."""
    return BatchEncoder(tokenizer_file, by_word)


def id_type(vocabulary: int) -> np.dtype:
    """The narrowest of 16 and 32 bits that holds every id."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
