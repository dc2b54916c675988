"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Words whose ids one Python worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Texts are encoded together up to about this many characters.
GROUP_CHARS = 1 << 22
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Stands for the end id between texts; no UTF-8 text holds this byte.
END = b"\xff"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, small enough to travel with the tasks."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text()


#: Words of printable characters up to U+017F, which normalisation leaves as they are but for capitals.
LATIN = re.compile("[!-~¡-ſ]+")
#: The pieces that the tokenizer cuts such a word into, in lower case: endings after an
#: apostrophe, letters, single digits, and runs of anything else.
LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ſ]+|[0-9²³¹¼½¾]|[^a-zªµºß-öø-ſ0-9²³¹¼½¾]+")
#: Kinds of bytes.  A word with an odd byte is not cut before it is looked up.
SPACE, LETTER, DIGIT, OTHER, ODD = range(5)


def _byte_kinds(special: Iterable[bytes]) -> np.ndarray:
    kinds = np.full(256, ODD, np.uint8)
    kinds[0x21:0x7F] = OTHER
    for kind, members in ((SPACE, b" \t\n\v\f\r"), (DIGIT, b"0123456789"), (OTHER, END),
                          (LETTER, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                          (ODD, b"'" + b"".join(token[:1] for token in special))):
        kinds[list(members)] = kind
    return kinds


LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def cut_words(data: np.ndarray, kinds: np.ndarray) -> pa.LargeBinaryArray:
    """Cut UTF-8 text that begins with white space into letters, single digits and runs of other characters.

    Letters are lower-cased.  Words with an odd byte stay whole and as they are.
    """
    kind = kinds[data]
    solid = kind != SPACE
    words = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    odd = np.zeros(len(data), bool)
    odd[words[0]:] = np.repeat(np.maximum.reduceat(kind, words) == ODD, np.diff(words, append=len(data)))
    first = kind == DIGIT
    first[1:] |= kind[1:] != kind[:-1]
    first &= ~odd
    first[words] = True
    starts = np.flatnonzero(first[solid])
    solid_bytes = np.where(odd, data, LOWER[data])[solid]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(np.append(starts, len(solid_bytes))), pa.py_buffer(solid_bytes)])


class PieceEncoder(dict):
    """Maps a piece, as the tokenizer's model sees it, to its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model

    def ids(self, piece: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[piece] = self.ids(piece)
        return ids


class WordEncoder(dict):
    """Maps a word, or a part that the tokenizer cuts from it, to its ids as little-endian 32-bit integers.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its words in order.  Plain words are cut into their pieces for many
    texts at once, and each distinct piece is looked up once for all of them.  Most have
    occurred before, which is many times faster than encoding them anew.  Other words are
    looked up whole; new ones mostly consist of pieces that have occurred.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = PieceEncoder(self.tokenizer)
        special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.find_special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)").search
        self.kinds = _byte_kinds(special)
        # The model sees the bytes of a character as characters of their own.
        self.model_chars = {code: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
                            for code in (*range(0xA1, 0x180), 0x307)}
        latin = [chr(code) for code in (*range(0x21, 0x7F), *range(0xA1, 0x180))]
        probe = " ".join(["Don't  stop, 12\nnew-lines\tor spaces. 'TIS!'s we'll_x9 Ça <|endoftext|>.",
                          *(f"a{char}B {char}{char}1 é{char}'s" for char in latin)])
        if next(self.encode([probe])).tobytes() != self._ids(probe) + np.uint32(END_ID).tobytes():
            raise ValueError("this tokenizer looks across white space or cuts words in another way; "
                             "words can't be encoded alone")

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _cut(self, text: str) -> list[str]:
        if LATIN.fullmatch(text):
            pieces = LATIN_PIECES.findall(text.lower())
            return pieces if text.isascii() else " ".join(pieces).translate(self.model_chars).split(" ")
        whole = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(whole)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word == END:
            ids = np.uint32(END_ID).tobytes()
        elif word.isalpha():
            ids = self.pieces.ids(word.decode())
        elif self.find_special(word):
            ids = self._ids(word.decode())
        else:
            ids = b"".join(map(self.pieces.__getitem__, self._cut(word.decode())))
        self[word] = ids
        return ids

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        after = b" " + END + b" "
        data = b" " + b"".join(text.encode() + after for text in texts)
        words = cut_words(np.frombuffer(data, np.uint8), self.kinds).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary()).take(words.indices)
        _, offsets, values = ids.buffers()
        ends = np.flatnonzero(words.indices.to_numpy() == np.flatnonzero(distinct == END)[0]) + 1
        start = 0
        for end in np.frombuffer(offsets, np.int64)[ends] // 4:
            # Copied, so that a text that is kept does not keep the others.
            yield np.frombuffer(values, "<u4", end - start, 4 * start).copy()
            start = end

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, with the end id after them."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        if group:
            yield from self._encode_group(group)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that its words serve all of the worker's tasks."""
    return WordEncoder(definition)
