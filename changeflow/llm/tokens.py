"""Token ids of many texts, one short stretch at a time.

Tokenizers spend most of their time on stretches of text that they met before.  An encoder cuts each text at blanks,
where no token can span the cut, and remembers what the stretches gave.  Workers keep their encoder between tasks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

#: Stretches that a worker remembers, unless told otherwise, before it forgets those not met again since; about 200 bytes each.
REMEMBERED = 900_000
#: Longer stretches are encoded each time.
LONGEST_REMEMBERED = 48
STRETCH = re.compile(rb"[\t\n\v\f\r ]*[^\t\n\v\f\r ]+|[\t\n\v\f\r ]+")
#: The same for texts with other blanks than the six of ASCII.
WIDE_BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WIDE_STRETCH = re.compile(f"[{WIDE_BLANKS}]*[^{WIDE_BLANKS}]+|[{WIDE_BLANKS}]+")
WIDE_SIGNS = tuple(s.encode() for s in ("\x85", "\xa0", "\u1680", "\u205f", "\u3000"))
WIDE_SPACE = re.compile(b"\xe2\x80[\x80-\x8a\xa8\xa9\xaf]")
LINES_AS_SPACES = bytes.maketrans(b"\n", b" ")
#: Letters with or without a line break or space before them and a run of signs after them, which no apostrophe begins.
PLAIN = re.compile("(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)((?!')[!-/:-@[-`{-~]*)")


def _byte_signs() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Remembered(dict):
    """What ``encode`` gave for each stretch; ``older`` holds those met before the last clearing."""

    def __init__(self, encode, older=None):
        super().__init__()
        self.encode, self.older = encode, older or {}

    def __missing__(self, stretch: bytes) -> bytes:
        ids = self.older.get(stretch)
        if ids is None:
            ids = self.encode(stretch)
        if len(stretch) <= LONGEST_REMEMBERED:
            self[stretch] = ids
        return ids


class TextEncoder:
    """Token ids of whole texts as little-endian 32-bit integers, equal to those of ``Tokenizer.encode`` without added ones.

    For byte-level tokenizers, both those that keep blanks and those that drop them and lower-case the text.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.signs = self.tokenizer.model, _byte_signs()
        self.drops_blanks = self._whole("a \n b") == self._whole("a b")
        self.space = self.signs[32]
        self.marks = {mark: self._whole(mark) for mark in ("", "\n")}  # runs of signs, too, as they are met
        self.known = Remembered(self._stretch)
        for sample in ("Abc", "\nabc.", "Éa,", "abc...") if self.drops_blanks else ("Abc", "\nabc.", " Éa,", "\n abc..."):
            if self._stretch((sample.lower() if self.drops_blanks else sample).encode()) != self._whole(sample):
                raise ValueError("this kind of tokenizer is not supported")

    def _whole(self, text: str) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _stretch(self, stretch: bytes) -> bytes:
        """The ids of one stretch.  Plain words go straight to the tokenizer's model, which takes a quarter of the time."""
        text = stretch.decode("utf-8", "replace")
        plain = PLAIN.fullmatch(text)
        if not plain:
            return self._whole(text)
        before, word, after = plain.groups()
        if not before and not after:
            return self._model_ids(word)
        ids, signs = self.known[word.encode()], self.marks.get(after)
        if signs is None:
            signs = self.marks[after] = self._whole(after)
        return self.marks[before] + ids + signs

    def _model_ids(self, word: str) -> bytes:
        if self.drops_blanks:
            word = word.lower()
        shown = word.replace(" ", self.space) if word.isascii() else word.encode().decode("latin-1").translate(self.signs)
        return array("I", [token.id for token in self.model.tokenize(shown)]).tobytes()

    def _cut(self, text: bytes) -> list[bytes]:
        """Stretches that together make up a text for tokenizers that keep blanks; none of their tokens spans two."""
        if any(sign in text for sign in WIDE_SIGNS) or b"\xe2\x80" in text and WIDE_SPACE.search(text):
            return [s.encode() for s in WIDE_STRETCH.findall(text.decode("utf-8", "replace"))]
        # Up to two blanks before a word are tokens of their own, but for a space right before it; so they may be cut apart.
        spread = text.translate(LINES_AS_SPACES)
        if b"   " in spread or spread.endswith(b"  ") or any(sign in text for sign in (b"\t", b"\r", b"\v", b"\f", b"\0")):
            return STRETCH.findall(text)
        return text.replace(b" ", b"\0 ").replace(b"\n", b"\0\n").split(b"\0")

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text."""
        if len(self.known) > self.remembered:
            self.known.older = {}
            self.known = Remembered(self._stretch, self.known)
        ids_of = self.known.__getitem__
        for text in texts:
            if b"<|" in text:  # special tokens are told by their exact text
                yield self._whole(text.decode("utf-8", "replace"))
            else:
                yield b"".join(map(ids_of, text.lower().split() if self.drops_blanks else self._cut(text)))


@lru_cache(maxsize=2)
def worker_encoder(tokenizer_json: str, remembered: int = REMEMBERED) -> TextEncoder:
    """This worker's encoder, which later tasks find with all that it remembers."""
    return TextEncoder(tokenizer_json, remembered)
