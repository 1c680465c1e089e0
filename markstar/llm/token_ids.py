"""Token ids of whole texts, with a memory of words already encoded.

Byte-level vocabularies split a text before each single space and around each line
break before any merge, so such a piece always has the same ids.  Pieces repeat a lot;
each worker asks the tokenizer only for those it has not met.  A text in which white
space meets white space, or that starts or ends with it, goes to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Most pieces that a worker remembers (about 200 bytes each).
MEMORY = 400_000

_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of Latin letters and the marks after it: two units that are never merged.
_PLAIN = re.compile(f"([{_LATIN}]+)([.,;:!?]*)").fullmatch


def vocabulary(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class _Uneven(Exception):
    """White space meets white space, so the text can't be cut at spaces."""


class _Pieces(dict):
    """Ids by piece; ``lead`` is what stands before each piece in the text."""

    def __init__(self, encoder: Encoder, lead: str):
        super().__init__()
        self.encoder, self.lead = encoder, lead

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Uneven
        plain = _PLAIN(piece)
        if plain:
            word, marks = plain.groups()
            ids = self[word] + self.encoder.marks(marks) if marks else self.encoder.unit(self.lead + word)
        else:
            ids = self.encoder.whole(self.lead + piece)
        if len(self) < MEMORY:
            self[piece] = ids
        return ids


@lru_cache(1)
def encoder(vocabulary_text: str) -> Encoder:
    """The encoder of this worker process, which keeps its memory from task to task."""
    return Encoder(vocabulary_text)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, vocabulary_text: str):
        self.tokenizer = Tokenizer.from_str(vocabulary_text)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        as_symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [chr(x) for x in range(0x20, 0x100) if re.fullmatch(f"[ .,;:!?{_LATIN}]", chr(x))]
        self.symbols = {ord(x): as_symbols(x)[0][0] for x in letters}
        self.line_break = self.whole("\n")
        self.first, self.spaced = _Pieces(self, ""), _Pieces(self, " ")
        self.marks = lru_cache(10_000)(self.unit)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def unit(self, text: str) -> bytes:
        """Ids of a text that the tokenizer would not split before merging."""
        tokens = self.model.tokenize(text.translate(self.symbols))
        return pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        first, spaced, out = self.first, self.spaced, []
        try:
            for line in text.split("\n"):
                head, *tail = line.split(" ")
                out.append(first[head])
                out += map(spaced.__getitem__, tail)
                out.append(self.line_break)
        except _Uneven:
            return self.whole(text)
        return b"".join(out[:-1])
