"""Token ids of whole texts, encoding each distinct word once per Python worker."""

from __future__ import annotations

import re
import struct
import unicodedata

#: Chunks between which a lower-casing word-end tokenizer never joins characters: runs of
#: ASCII punctuation and control characters (without the apostrophe of contractions) and
#: what lies between them.
_MARKS = r"\x00-\x08\x0e-\x1f!-&(-/:-@\[-`{-\x7f"
_CHUNK = re.compile(rf"[{_MARKS}]+|[^ \n{_MARKS}]+")
_PIECE = re.compile("[a-z]+|[0-9]")
_ODD = re.compile(r"[^\x00-\x7f\w]")
#: The letters that byte-level models write for bytes; printable ones stand for themselves.
_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
#: Words in each half of a worker's cache, which takes 75 MB when full (measured). Longer
#: chunks are encoded each time.
_CACHED, _LONGEST = 200_000, 64


class WordIds(dict):
    """Maps a chunk of text to its token ids as little-endian unsigned 32-bit bytes.

    For byte-level BPE tokenizers that lower-case, drop white space and split words from
    punctuation. When the cache is full it becomes the old half, from which words in use
    come back, so a worker's memory doesn't grow with the vocabulary."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.old: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        found = self.old.get(chunk)
        if found is None:
            found = self._encode(chunk)
        if len(chunk) <= _LONGEST:
            if len(self) >= _CACHED:
                self.old = dict(self)
                self.clear()
            self[chunk] = found
        return found

    def _encode(self, chunk: str) -> bytes:
        if chunk.isalpha() and chunk == chunk.lower() and (chunk.isascii() or unicodedata.is_normalized("NFC", chunk)):
            # A word of letters is one piece for the model.
            word = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(_LETTERS)
            ids = [t.id for t in self.model.tokenize(word)]
        elif len(chunk) > 1 and chunk.isascii() and chunk.isalnum():
            # Runs of letters and single digits are pieces of their own, and few are new.
            return b"".join(map(self.__getitem__, _PIECE.findall(chunk.lower())))
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        plain = "<|" not in text and "'" not in text and (
            text.isascii() or not _ODD.search(text) and "Σ" not in text and "İ" not in text
            and unicodedata.is_normalized("NFC", text))
        chunks = _CHUNK.findall(text.lower()) if plain else text.replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, chunks))


_LOADED: dict[int, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's encoder for this tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _LOADED:
        _LOADED[key] = WordIds(tokenizer_json)
    return _LOADED[key]
