"""Token ids of whole texts, as the `tokenizers` library gives them.

A text falls into pieces at places where the split patterns of byte-pair
tokenizers always end a word: before white space that follows other characters,
and where punctuation follows a letter or digit. The ids of a text are the ids
of its pieces, one after another. Most pieces occur again and again, so each
worker keeps the ids of those it has met and encodes only new ones.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# The characters with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
TOGETHER = 200_000  # pieces of the texts that are looked up together
_MARKS = rf"(?:[^\w{WHITE_SPACE}]|_)"
_PIECES = re.compile(rf"[{WHITE_SPACE}]*[^\W_]+|[{WHITE_SPACE}]*{_MARKS}+[^\W_]*|[{WHITE_SPACE}]+").findall


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's JSON file; `folder` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TokenIds:
    """Gives texts' ids as little-endian unsigned 32-bit integers.

    The tokenizer must have a special token, which separates the pieces that
    are encoded together. `keep` bounds the number of pieces held in memory.
    """

    def __init__(self, definition: str, keep: int = 1_000_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._separator, self._separator_id = next(iter(special.items()))
        # A dotted capital I becomes a letter and a mark in lower case, which joins what follows.
        self._unsplit = (*special, "İ")
        self._known: dict[str, bytes] = {}
        self._keep = keep

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        groups = [pieces[i : i + 5000] for i in range(0, len(pieces), 5000)]
        for group in groups:
            found = self._tokenizer.encode_batch_fast([self._separator.join(group)], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype="<u4")
            ends = [*(np.flatnonzero(ids == self._separator_id) * 4).tolist(), len(ids) * 4]
            raw, start = ids.tobytes(), 0
            for piece, end in zip(group, ends, strict=True):
                self._known[piece] = raw[start:end]
                start = end + 4

    def _joined(self, held: list[bytes | list[str]]) -> list[bytes]:
        """The ids of texts given by their pieces, or by their ids."""
        try:
            return [own if isinstance(own, bytes) else b"".join(map(self._known.__getitem__, own)) for own in held]
        except KeyError:
            new = set().union(*(own for own in held if not isinstance(own, bytes)))
            if len(self._known) + len(new) > self._keep:
                self._known.clear()
            self._learn([piece for piece in new if piece not in self._known])
            return self._joined(held)

    def of(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each whole text; none for a missing one. New pieces of many texts are encoded together."""
        out, held, size = [], [], 0
        for text in texts:
            text = text or ""
            if any(mark in text for mark in self._unsplit):
                held.append(self._whole(text))
            else:
                # Composed letters first, as a mark could otherwise part from its letter.
                held.append(_PIECES(text if text.isascii() or self._tokenizer.normalizer is None else unicodedata.normalize("NFC", text)))
            size += len(held[-1])
            if size >= TOGETHER:
                out += self._joined(held)
                held, size = [], 0
        return out + self._joined(held)

    def of_rows(self, batch: pa.RecordBatch, rows: int = 500) -> Iterator[tuple[int | None, bytes]]:
        """The key and ids of each row (key, text), worked out for some `rows` at a time."""
        for start in range(0, batch.num_rows, rows):
            keys, texts = (column.to_pylist() for column in batch.slice(start, rows).columns)
            yield from zip(keys, self.of(texts), strict=True)


@lru_cache(maxsize=2)
def token_ids(definition: str) -> TokenIds:
    """One `TokenIds` for each tokenizer in a worker process, shared by its tasks."""
    return TokenIds(definition)
