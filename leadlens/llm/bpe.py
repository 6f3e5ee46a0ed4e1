"""Byte-pair encoding and decoding of whole texts.

A text is cut into words, and each word is encoded by dynamic programming over its
prefixes. The encoding of a prefix ends in one certain token: the one that is a suffix of
the prefix and can follow the last token of what stands before it. Two tokens can follow
each other if no merge would ever join them across their border. So one token is kept for
each prefix, and the tokens of the word are read off from its end. The time grows with the
word's length, whatever the order of merges.

A suffix automaton of the vocabulary reads the word and gives, for each prefix, the tokens
it ends with, from the longest to the shortest.
"""

from __future__ import annotations

import json
import os
import re
import struct

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import documents

VOCABULARY = "byte_bpe_50k.json"
# Letters and numbers that came after Unicode 16, whose classes the encoding follows.
LATER = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F "
    "12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA "
    "18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 "
    "1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F")
# Encoded words that a task remembers.
REMEMBERED = 400_000
NEVER = 1 << 60


def byte_names() -> dict[str, int]:
    """Characters that stand for bytes in vocabulary files.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters
    from 256 on, in order.
    """
    visible = {b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_pattern(end: int) -> re.Pattern:
    """Cuts a text into words, each with a space before it if there is one.

    A word has letters only, numbers only, or other characters only. The classes are
    written out as ranges of the characters below ``end``. Up to 0x10000 they are looked up
    in a table; above, each range is tried, which is slow.
    """
    later = "".join("-".join(chr(int(c, 16)) for c in part.split("-")) for part in LATER.split())
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, end))))
    letters, numbers, spaces = (
        "".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}"
                for m in regex.finditer(f"{kind}+", every, regex.V1))
        for kind in (rf"[\p{{L}}--[{later}]]", rf"[\p{{N}}--[{later}]]", r"\s"))
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+"
                      f"| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


class TokenAutomaton:
    """Suffix automaton of all tokens.

    ``ends_with`` has, for each state, the longest token that its longest string ends with;
    ``shorter`` has the next shorter one of each token.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.follow, self.link, self.length = [{}], [-1], [0]
        state_of = {}
        for token, text in tokens.items():
            state = 0
            for byte in text:
                state = self._add(state, byte)
        for token, text in tokens.items():
            state = 0
            for byte in text:
                state = self.follow[state][byte]
            state_of[state] = token  # the token is the longest string of its state
        self.ends_with, self.shorter = [-1] * len(self.link), {}
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above = self.ends_with[self.link[state]]
            token = state_of.get(state)
            if token is not None:
                self.shorter[token] = above
            self.ends_with[state] = above if token is None else token

    def _new(self, length: int, link: int, follow: dict) -> int:
        self.follow.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _exact(self, state: int, byte: int) -> int:
        """The state whose longest string is that of ``state`` and then ``byte``."""
        target = self.follow[state][byte]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.follow[target]))
        self.link[target] = copy
        while state >= 0 and self.follow[state].get(byte) == target:
            self.follow[state][byte] = copy
            state = self.link[state]
        return copy

    def _add(self, state: int, byte: int) -> int:
        if byte in self.follow[state]:
            return self._exact(state, byte)
        new = self._new(self.length[state] + 1, 0, {})
        while state >= 0 and byte not in self.follow[state]:
            self.follow[state][byte] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, byte)
        return new


class Remembered(dict):
    """Results of a function, up to ``REMEMBERED`` of them."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.function(key)
        return value


class Encoder:
    """A vocabulary file's encoding, with its special tokens.

    Each token but the single bytes must come from one merge.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        byte_of = byte_names()
        ids = read["model"]["vocab"]
        self.texts = {i: bytes(map(byte_of.__getitem__, t)) for t, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.specials = regex.compile("|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.merges, self.made, self.halves = {}, dict.fromkeys(self.texts, -1), {}
        for rank, (left, right) in enumerate(read["model"]["merges"]):
            token = ids[left + right]
            if token in self.halves:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.halves[token] = ids[left], ids[right]
            self.merges[self.halves[token]] = self.made[token] = rank
        usable = {}
        for token in sorted(self.texts, key=self.made.__getitem__):
            halves = self.halves.get(token)
            if len(self.texts[token]) == 1 or halves and halves[0] in usable and (
                    halves[1] in usable and self.apart(*halves, self.made[token])):
                usable[token] = self.texts[token]
        self.automaton = TokenAutomaton(usable)
        self.size = {t: len(text) for t, text in usable.items()}
        self.texts |= {i: t.encode() for t, i in self.special.items()}
        self.short, self.long = word_pattern(0x10000), word_pattern(0x110000)
        self.words, self.fitting = Remembered(self.pack_word), Remembered(self.fit)

    def apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge before ``until`` joins two neighbours across their border.

        Goes back in time from the finished tokens to their bytes, undoing the later merge
        first. At each step the two parts at the border stood side by side until one of
        them was merged with its other neighbour. Equal merges run from left to right.
        """
        made, left_until, right_until = self.made, until, until
        while True:
            rank = self.merges.get((left, right), NEVER)
            if rank < left_until and rank <= right_until and rank < until:
                return False
            if made[left] > made[right]:
                left, left_until = self.halves[left][1], made[left]
            elif made[right] >= 0:
                right, right_until = self.halves[right][0], made[right]
            else:
                return True

    def fit(self, pair: int) -> bool:
        """Whether the first of two tokens, packed in one number, can stand before the other."""
        return self.apart(pair >> 32, pair & 0xFFFFFFFF)

    def encode_word(self, word: bytes) -> list[int]:
        auto, size, fitting = self.automaton, self.size, self.fitting
        follow, link, longest, shorter = auto.follow, auto.link, auto.length, auto.shorter
        last, state, length = [], 0, 0  # last: the last token of each prefix
        for end, byte in enumerate(word, 1):
            while byte not in follow[state]:  # every byte is a token, so this ends
                state = link[state]
                length = longest[state]
            state = follow[state][byte]
            length += 1
            token = auto.ends_with[state if length == longest[state] else link[state]]
            while end > size[token]:
                before = last[end - size[token] - 1]
                if fitting[before << 32 | token]:
                    break
                token = shorter[token]
            last.append(token)
        tokens, end = [], len(word)
        while end:
            tokens.append(last[end - 1])
            end -= size[tokens[-1]]
        return tokens[::-1]

    def encode(self, text: str) -> bytes:
        """Ids of the text's tokens, each as a little-endian number of four bytes."""
        packed, start = [], 0
        for special in self.specials.finditer(text):
            packed += self.encode_plain(text[start:special.start()]), struct.pack(
                "<I", self.special[special[0]])
            start = special.end()
        return b"".join([*packed, self.encode_plain(text[start:])])

    def encode_plain(self, text: str) -> bytes:
        """As ``encode``, but for a text without special tokens."""
        pattern = self.short if len(text.encode("utf-16-le")) == 2 * len(text) else self.long
        return b"".join(map(self.words.__getitem__, pattern.findall(text)))

    def pack_word(self, word: str) -> bytes:
        tokens = self.encode_word(word.encode())
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that aren't whole characters become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.texts.__getitem__, numbers)).decode("utf-8", "replace")


def encode_texts(text: Column, encoder: Broadcast) -> Column:
    """Ids of each whole text's tokens, packed as little-endian numbers of four bytes.

    A null text is read as an empty one, which has no tokens.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(encoder.value.encode)

    return encode(text)


def decode_texts(ids: Column, encoder: Broadcast) -> Column:
    """The text of each row's packed ids; null stays null."""

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(encoder.value.decode, na_action="ignore")

    return decode(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, ids and decoded for each row, with the vocabulary file at ``path``.

    One function returns both: of two chained ones, Spark would run the first twice.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(path))

    @F.pandas_udf("ids binary, decoded string")
    def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
        ids = texts.fillna("").map(encoder.value.encode)
        return pd.DataFrame({"ids": ids, "decoded": ids.map(encoder.value.decode)})

    return docs.select("doc_id", encode_and_decode("text").alias("both")).select(
        "doc_id", "both.ids", "both.decoded")


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of its tokens, and digests of their ids and of the decoded text.

    The vocabulary is looked for in the folder that TOKENIZER_DIR names.
    """
    found = round_trip(documents(spark, root),
                       os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
