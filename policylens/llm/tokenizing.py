"""Tokenizer files, and encoding each distinct word once per worker.

A tokenizer cuts a text into pieces before it looks up tokens. Where those cuts fall on spaces, a
text's tokens are those of its words laid end to end, and a word's tokens can be remembered.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from policylens.llm.words import extend_hashes

Splitter = Callable[[bytes], list[bytes]]
EncodeFn = Callable[[str], list[int]]

# Packed token ids are little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# These bound a worker's memo to about 130 MB. Whatever is not in it is encoded again.
_MEMO_SLOTS = 2**22
_MEMO_NUMBERS = 2**23
_KEY_BYTES = 16
_SLOT_DTYPE = np.dtype(
    [("head", "u8"), ("tail", "u8"), ("start", "i4"), ("count", "i4")]
)

# Before a space that follows a visible character of one or two bytes.
_BEFORE_SPACE = re.compile(rb"(?= )(?:(?<=[!-~])|(?<=[\xc3-\xdf].))")
_SPACING_PROBE = " It's a  b \n c\n\nd,  12 3 's . ! \t e\u0301f \xa0 Σ g  "

# Most words are Latin letters and perhaps closing marks, and can skip normalising and cutting.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]++)([{_PUNCTUATION}]*+)")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, or else in the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_json(path: str) -> str:
    """A tokenizer's JSON. It travels with the tasks, so executors need not see the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """The tokenizer's own normalising and cutting into pieces, as one function."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    if tokenizer.pre_tokenizer is None:
        return lambda text: [normalize(text)]
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [piece for piece, _ in split(normalize(text))]


def make_word_splitter(tokenizer: Tokenizer, keep_spaces: bool = False) -> Splitter:
    """The quickest way to cut UTF-8 text that leaves the tokenizer's pieces as they are.

    With `keep_spaces` the parts add up to the text. If no way is safe, the text stays whole.
    """
    cuts = [_BEFORE_SPACE.split] if keep_spaces else [bytes.split, _BEFORE_SPACE.split]
    added = tokenizer.get_added_tokens_decoder().values()
    if not any(
        token.lstrip or token.rstrip or re.search(r"\s", token.content)
        for token in added
    ):
        pieces = make_pre_tokenizer(tokenizer)
        for cut in cuts:
            parts = map(bytes.decode, cut(_SPACING_PROBE.encode()))
            if [piece for part in parts for piece in pieces(part)] == pieces(
                _SPACING_PROBE
            ):
                return cut
    return lambda text: [text]


class WordCache:
    """A list of 32-bit numbers for each word, computed unless the word was seen lately.

    A word has one slot, which holds its bytes and length and points to its numbers. Unlike a
    dictionary, that can be looked up for a whole chunk of words at once. The few words that are too
    long for a slot are remembered only within their chunk.
    """

    def __init__(self, compute: Callable[[str], Iterable[int]]):
        self._compute = compute
        self._slots = np.zeros(_MEMO_SLOTS, _SLOT_DTYPE)
        self._numbers = array("I")

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words laid end to end, and how many each word has."""
        if len(self._numbers) > _MEMO_NUMBERS:
            self._slots[:], self._numbers = 0, array("I")
        keys = np.array(words, f"S{_KEY_BYTES}")
        sizes = np.fromiter(map(len, words), int)
        keys.view(np.uint8)[_KEY_BYTES - 1 :: _KEY_BYTES] = (
            np.minimum(sizes, _KEY_BYTES) + 1
        )
        heads, tails = keys.view(np.uint64).reshape(-1, 2).T
        slots = extend_hashes(extend_hashes(0, heads), tails).view(np.int64) & (
            _MEMO_SLOTS - 1
        )
        entries = self._slots.take(slots)

        unseen = np.flatnonzero((entries["head"] != heads) | (entries["tail"] != tails))
        new = {}
        which = np.array(
            [new.setdefault(words[at], len(new)) for at in unseen.tolist()], int
        )
        bounds = np.array([len(self._numbers), *map(self._add, new)])
        entries["head"][unseen], entries["tail"][unseen] = heads[unseen], tails[unseen]
        entries["start"][unseen], entries["count"][unseen] = (
            bounds[which],
            np.diff(bounds)[which],
        )
        short = unseen[sizes[unseen] < _KEY_BYTES]
        self._slots.put(slots[short], entries.take(short))

        counts = entries["count"].astype(np.int64)
        shifts = np.repeat(entries["start"] - (np.cumsum(counts) - counts), counts)
        return (
            np.frombuffer(self._numbers, np.uint32).take(
                shifts + np.arange(len(shifts))
            ),
            counts,
        )

    def _add(self, word: bytes) -> int:
        self._numbers.extend(self._compute(word.decode()))
        return len(self._numbers)


def make_text_encoder(
    tokenizer: Tokenizer, encode_word: EncodeFn, encode_piece: EncodeFn
) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from whole texts to the token ids of each.

    `encode_word` takes any text, and `encode_piece` one that is already normalised and cut.
    """
    spellings = _build_letter_translation(tokenizer)
    encode_marks = lru_cache(encode_word)

    def encode_new_word(word: str) -> list[int]:
        plain = spellings and _PLAIN_WORD.fullmatch(word)
        if not plain:
            return encode_word(word)
        return encode_piece(plain[1].translate(spellings)) + encode_marks(plain[2])

    cut = make_word_splitter(tokenizer)
    memo = WordCache(encode_new_word)

    def encode(texts: list[str]) -> list[np.ndarray]:
        words, ends = [], []
        for text in texts:
            words += cut(text.encode())
            ends.append(len(words))
        ids, counts = memo.look_up(words)
        return np.split(ids, np.append(0, np.cumsum(counts))[ends])[:-1]

    return encode


def token_ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def serialize_token_ids(ids: np.ndarray, packed: bool) -> bytes | np.ndarray:
    """Token ids as a value of `ids_type(packed)`."""
    return (
        ids.astype(TOKEN_ID_DTYPE, copy=False).tobytes()
        if packed
        else ids.astype(np.int32)
    )


def _build_letter_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """What each Latin letter becomes in a piece; nothing unless a run of them is just one piece."""
    pieces = make_pre_tokenizer(tokenizer)
    plain = set(_LETTERS + _PUNCTUATION)
    spellings = {ord(letter): "".join(pieces(letter)) for letter in _LETTERS}
    is_one_piece = pieces(_LETTERS + _PUNCTUATION) == [
        _LETTERS.translate(spellings),
        *pieces(_PUNCTUATION),
    ]
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        spellings
        if is_one_piece and not any(set(t.content) <= plain for t in added)
        else {}
    )
