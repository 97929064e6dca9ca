"""Exact byte-pair encoding of words by backtracking over longest matches.

A text's encoding is the one token sequence in which every neighbouring pair
is *compatible*: replaying the merges that built both tokens never joins
symbols across their border.  An Aho-Corasick pass finds every token that
starts at each position; the encoder takes the longest, checks it against its
left neighbour, and backs up where no token fits.  Positions proved to be dead
ends are never tried again, so the time is linear in the word's length.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

CACHED_PIECES = 200_000
# Longer pieces are rare and are not cached, which bounds the caches' bytes.
LONGEST_CACHED = 64
# Characters of a long word that one search of the automaton covers.
SEARCHED = 32
CACHED_PAIRS = 500_000
WORD_END = "</w>"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies print for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordBpe:
    """A vocabulary file with word ends: lower case, white space dropped.

    Symbols are held as one character each: a byte ``b`` inside a word is
    ``chr(b)``, the last byte of a word ``chr(256 + b)``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}

        def symbols(token: str) -> str:
            ends = token.endswith(WORD_END)
            codes = [letters[c] for c in (token[:-len(WORD_END)] if ends else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + 256 * ends)

        self.parts: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for pair in spec["model"]["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            token = vocab[left + right]
            self.parts[token] = vocab[left], vocab[right]
            self.joined[vocab[left], vocab[right]] = token
        self.fits: dict[int, bool] = {}
        # Each entry is (length, id, entry of the next shorter token that it starts with).
        self.automaton = ahocorasick.Automaton()
        texts = {symbols(t): i for t, i in vocab.items()
                 if i not in self.parts or not self._crossed(*self.parts[i], before=i)}
        self.longest_token = max(map(len, texts))
        for text in sorted(texts, key=len):
            shorter = next((text[:n] for n in range(len(text) - 1, 0, -1) if text[:n] in texts), None)
            self.automaton.add_word(
                text, (len(text), texts[text], shorter and self.automaton.get(shorter)))
        self.automaton.make_automaton()
        self.splitter = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
        # The same for lower-case ASCII, which needs no tables of letters and takes half the time.
        self.ascii_splitter = re.compile(r"[a-z]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^ \t-\ra-z0-9]+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Decoding: all tokens in one buffer, each followed by a blank.
        pieces = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stood at one edge of ``token``, with the merge that used each up."""
        found, used = [], float("inf")
        while True:
            found.append((token, used))
            if token not in self.parts:
                return found
            token, used = self.parts[token][side], token

    def _crossed(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether a merge earlier than ``before`` joins pieces across the border.

        Token ids follow merge order.  Of equal merges the leftmost comes
        first, so the left token's own merge wins a tie and the right one's
        loses it.
        """
        for a, a_used in self._edge(left, 1):
            for b, b_used in self._edge(right, 0):
                merge = self.joined.get((a, b))
                if merge is not None and merge < before and merge < a_used and merge <= b_used:
                    return True
        return False

    def compatible(self, left: int, right: int) -> bool:
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        known = self.fits[left << 32 | right] = not self._crossed(left, right)
        return known

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word (text between splits, already lower case)."""
        data = word.encode("utf-8", "surrogatepass")
        text = data[:-1].decode("latin-1") + chr(256 + data[-1])
        fits, last = self.fits, -1
        # Each prefix has one valid encoding, so a position is entered once at most.
        tokens, tried, dead = [], [], set()
        at, size, option = 0, len(text), None
        # The automaton streams the longest token from each place where the last one ended.  It gets
        # a stretch at a time, as it copies its text, and starts anew before a token could be cut.
        stretch = SEARCHED + self.longest_token
        longest, renewed = self.automaton.iter_long(text[:stretch]), SEARCHED
        while at < size:
            first = option is None
            if first:
                if at > renewed:
                    longest, renewed = self.automaton.iter_long(text[at:at + stretch]), at + SEARCHED
                option = next(longest)[1]
            while option:
                length, token, shorter = option
                if at + length not in dead:
                    fit = last < 0 or fits.get(last << 32 | token)
                    if fit or fit is None and self.compatible(last, token):
                        tokens.append(token)
                        tried.append((at, shorter))
                        last = token
                        at += length
                        if not first:
                            renewed = -1
                        option = None
                        break
                option, first = shorter, False
            else:
                dead.add(at)
                tokens.pop()
                last = tokens[-1] if tokens else -1
                at, option = tried.pop()
                option = option or ()
        return tokens

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece that is not among the latest ones.

        A full cache becomes the older one, from which pieces still in use
        move back, so frequent ones are never worked out twice.
        """
        known = self.older.get(piece)
        if known is None:
            ids = self.encode_word(piece)
            known = struct.pack(f"<{len(ids)}I", *ids)
            if len(piece) > LONGEST_CACHED:
                return known
        if len(self.pieces) >= CACHED_PIECES:
            self.older, self.pieces = self.pieces, {}
        self.pieces[piece] = known
        return known

    def _plain(self, text: str) -> bytes:
        splitter = self.ascii_splitter
        if not text.isascii():
            splitter = self.splitter
            # Letters are lowered one by one: a final sigma is no special case.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known, new = self.pieces.get, self._piece
        return b"".join([known(p) or new(p) for p in splitter.findall(text.lower())])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if "<|" not in text:
            return self._plain(text)
        return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special
                        else self._plain(part) for part in self.specials.split(text))

    def decode(self, ids: bytes) -> str:
        """The tokens' texts joined by blanks."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return ""
        begin, lengths = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(begin - ends + lengths, lengths)
        return self.buffer[at[:-1]].tobytes().decode()


@lru_cache(maxsize=4)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(text: Column, path: str | None = None) -> Column:
    """Ids of each text as packed little-endian 32-bit integers; null counts as empty."""
    path = path or default_path()

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        bpe = word_bpe(path)
        return pd.Series([bpe.encode(t) if t else b"" for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The text of packed ids, special tokens included; null counts as empty."""
    path = path or default_path()

    @F.pandas_udf("string")
    def texts(packed: pd.Series) -> pd.Series:
        bpe = word_bpe(path)
        return pd.Series([bpe.decode(p) if p else "" for p in packed], dtype=object)

    return texts(ids)


def encode_and_decode(text: Column, path: str | None = None) -> Column:
    """A struct of each text's ``ids``, as from ``encode``, and the text they are ``decoded`` to.

    Where one query needs both, this encodes every text once.  Spark puts
    ``encode`` into the call of a ``decode`` that follows it and runs it twice.
    """
    path = path or default_path()

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        bpe = word_bpe(path)
        ids = [bpe.encode(t) if t else b"" for t in texts]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                             "decoded": pd.Series([bpe.decode(i) for i in ids], dtype=object)})

    return both(text)
