"""Token ids of whole texts, encoded word by word with a cache.

A tokenizer that drops white space gives a text the ids of its words one after
another, so each distinct word needs encoding only once per worker.  Prose
repeats its words, which makes this several times cheaper than encoding every
text afresh, with the same ids.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A run of plain or Latin-1 letters, then ASCII marks that never join a letter
# in one token.  Apostrophes (contractions), digits and all else take the
# general path.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

_LONGEST_CACHED = 64


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}


class WordEncoder(dict):
    """Maps words to their ids as unsigned 32-bit integers; bounded to ``capacity`` words."""

    def __init__(self, tokenizer_file: str, capacity: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.capacity = capacity
        config = json.loads(self.tokenizer.to_str())
        steps = _flat(config.get("pre_tokenizer"), "pretokenizers")
        split = steps[0] if steps else {}
        pattern = (split.get("pattern") or {}).get("Regex", " ")
        self.by_word = (
            split.get("type") == "Split"
            and split.get("behavior") == "Removed"
            and bool(split.get("invert"))
            and " " not in pattern
            and r"[\p{L}]+" in pattern
            and config.get("post_processor") is None
        )
        kinds = [step["type"] for step in _flat(config.get("normalizer"), "normalizers")]
        self.by_letters = self.by_word and kinds == ["NFC", "Replace", "Lowercase"] and steps[-1]["type"] == "ByteLevel"
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        """The ids of a word not kept: letters in lower case are kept, their spellings are put together from them."""
        plain = _PLAIN_WORD.fullmatch(word) if self.by_letters else None
        if not plain:
            return self._keep(word, self._general(word))
        letters, marks = plain[1].lower(), plain[2]
        ids = self.get(letters) or self._keep(letters, self._letters(letters))
        return ids + (self.get(marks) or self._keep(marks, self._general(marks))) if marks else ids

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(word) <= _LONGEST_CACHED:
            if len(self) >= self.capacity:
                self.clear()
            self[word] = ids
        return ids

    def _letters(self, word: str) -> bytes:
        """A word of letters only is one piece of the split, so the model can encode it directly."""
        if not word.isascii():
            word = "".join(map(self.letters.__getitem__, word.encode()))
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def _general(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, as the tokenizer itself gives them, and where each text's ids end.

        A null or empty text has no ids.
        """
        texts = texts.fill_null("")
        if self.by_word:
            words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            distinct = words.flatten().dictionary_encode()
            codes, bounds = distinct.indices.to_numpy(), words.offsets.to_numpy()
            parts = list(map(self.__getitem__, distinct.dictionary.to_numpy(zero_copy_only=False)))
        else:
            parts = list(map(self._general, texts.to_pylist()))
            codes, bounds = np.arange(len(parts)), np.arange(len(parts) + 1)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        pool = np.frombuffer(b"".join(parts), np.uint32)
        starts = np.cumsum(lengths) - lengths
        taken = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(taken)])
        ids = pool[np.repeat(starts[codes] - ends[:-1], taken) + np.arange(ends[-1])]
        return ids, ends[bounds[1:] - bounds[0]]


def _flat(step: dict | None, name: str) -> list[dict]:
    return [] if not step else step[name] if step["type"] == "Sequence" else [step]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most_bytes`` of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    groups = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)] if len(sizes) else [0]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


@functools.lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this worker process, kept between tasks."""
    return WordEncoder(tokenizer_file)
