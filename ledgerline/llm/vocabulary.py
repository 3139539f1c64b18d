"""What the BPE operators share: vocabulary files, text splitting, worker caches.

A tokenizer file of the ``tokenizers`` library is read once per Python worker.
Texts are cut at white space into chunks that encode independently of their
surroundings, and each distinct chunk is encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

# Characters below this code point are unchanged by NFC and have one reading of
# letter, number and space in every Unicode version; texts that go beyond them
# are split by the tokenizers library itself.
_PLAIN_BELOW = 0x250
# Python and the library disagree on whether these separate words.
_UNSURE = "\x1c\x1d\x1e\x1f\x85\xa0"
_NOT_PLAIN = re.compile(f"[{_UNSURE}{chr(_PLAIN_BELOW)}-\U0010ffff]")

# Entries a worker keeps before it starts a new cache.
CACHE_ENTRIES = 250_000
# Characters of text handled at a time, so that a batch of long texts stays small.
SLICE_CHARS = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of vocabulary file ``name`` in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read on the driver and shipped to the tasks.

    Vocabulary files are a few megabytes whatever the corpus, so executors need
    no file of their own.
    """
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str):
    """The library's tokenizer of a vocabulary text, once per worker."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def added_tokens(vocabulary: str) -> dict[str, int]:
    """The added tokens, which are found in the raw text before anything else."""
    return {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens", [])}


def added_token_pattern(added: Iterable[str]) -> re.Pattern[str]:
    """A splitting pattern that keeps the added tokens; matches nothing if there are none."""
    longest_first = sorted(added, key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")" if longest_first else "(?!)")


def is_plain(text: str) -> bool:
    """True when Python's own splitting agrees with the library's on ``text``."""
    try:
        text.encode("latin-1")  # much faster than the pattern, and true of most texts
    except UnicodeEncodeError:
        return not _NOT_PLAIN.search(text)
    return not any(c in text for c in _UNSURE)


def plain_class(kinds: str) -> str:
    """The plain characters whose Unicode category starts with one of ``kinds``, for a regex set."""
    chars = (chr(i) for i in range(_PLAIN_BELOW))
    return "".join(re.escape(c) for c in chars if unicodedata.category(c)[0] in kinds)


class ChunkCache:
    """Chunk of text -> its encoding, filled in batches by ``encode_many``.

    ``encode_many`` takes a list of chunks and returns their encodings in order.
    When the cache outgrows its limit it starts anew, so a worker's memory stays
    bounded however many distinct words the corpus has.
    """

    def __init__(self, encode_many: Callable[[list[str]], list], entries: int = CACHE_ENTRIES):
        self.known: dict[str, object] = {}
        self.encode_many = encode_many
        self.entries = entries

    def learn(self, chunk_lists: Iterable[list[str]]) -> None:
        """Make sure that every chunk of the lists has its encoding."""
        if len(self.known) > self.entries:
            self.known.clear()
        missing = list(set().union(*chunk_lists).difference(self.known))
        if missing:
            self.known.update(zip(missing, self.encode_many(missing), strict=True))


def slices(texts: list[str]) -> Iterable[list[str]]:
    """``texts`` in order, in runs of about ``SLICE_CHARS`` characters."""
    run: list[str] = []
    size = 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


class WordEncoder:
    """Encodes texts with a vocabulary of lower-cased words that end in a marker.

    Such a vocabulary drops white space, so the words between two spaces encode
    on their own. ``encode_words`` turns byte-mapped words into arrays of ids;
    what it does is up to the operator. Ids come back as little-endian unsigned
    32-bit integers.
    """

    def __init__(
        self, vocabulary: str, encode_words: Callable[[list[str]], list[bytes]], entries: int = CACHE_ENTRIES
    ):
        self.tokenizer = load_tokenizer(vocabulary)
        self.added = {k: np.uint32(v).tobytes() for k, v in added_tokens(vocabulary).items()}
        self.split_added = added_token_pattern(self.added).split
        letters, numbers = plain_class("L"), plain_class("N")
        self.pieces = re.compile(
            rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\s{letters}{numbers}]+"
        ).findall
        self.words = ChunkCache(encode_words, entries)
        self.chunks = ChunkCache(self._encode_chunks, entries)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # Most chunks are one word of plain letters, which byte-level vocabularies spell as it is.
        pieces = [
            [c] if c.isascii() and c.isalpha() else [byte_mapped(p) for p in self.pieces(c)] for c in chunks
        ]
        self.words.learn(pieces)
        known = self.words.known.__getitem__
        return [b"".join(map(known, p)) for p in pieces]

    def _encode_other(self, text: str) -> bytes:
        """Texts with added tokens or with characters that only the library splits."""
        out = []
        for part in self.split_added(text):
            if part in self.added:
                out.append(self.added[part])
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part)
                words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
                self.words.learn([words])
                out.extend(map(self.words.known.__getitem__, words))
        return b"".join(out)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; an empty text has none."""
        out: list[bytes] = []
        known = self.chunks.known.__getitem__
        for run in slices(texts):
            plain = [
                t.lower().split() if is_plain(t) and not any(a in t for a in self.added) else None
                for t in run
            ]
            self.chunks.learn(c for c in plain if c is not None)
            out.extend(
                self._encode_other(t) if c is None else b"".join(map(known, c))
                for t, c in zip(run, plain, strict=True)
            )
        return out


@lru_cache(maxsize=1)
def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


@lru_cache(maxsize=1)
def _byte_table() -> dict[int, str]:
    return dict(enumerate(byte_characters()))


def byte_mapped(word: str) -> str:
    """``word`` as byte-level vocabularies spell it, one character for each UTF-8 byte."""
    return word.encode("utf-8", "surrogatepass").decode("latin-1").translate(_byte_table())
