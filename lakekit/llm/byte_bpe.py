"""Byte-level BPE over whole texts, encoding each distinct word once.

A tokenizer file fixes the vocabulary, the merges and the special tokens. Text
is first cut in front of each blank that a word follows, where a new word
always begins; most of these pieces repeat, so a bounded memory of them spares
nearly all the work. Two encoders of distinct words can be plugged in:

* :class:`TrieEncoder` walks the words as a trie in depth-first order. The
  last token of each prefix's encoding is its whole state: it follows from the
  states of shorter prefixes, so words with a common beginning share that work.
* :class:`LibraryEncoder` asks the BPE model of the ``tokenizers`` library.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakekit.llm.texts import map_texts, release_memory

#: A blank that begins a piece: anything but white space follows it.
PIECE = re.compile(r" (?=\S)")
#: White space in which not every blank begins a piece, for Arrow, whose own \s knows ASCII only.
WIDE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}] (?:[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|\z)"
#: The published split pattern of this family of tokenizers.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Punctuation that often ends a piece and is a word of its own after letters.
MARKS = tuple(".,:;!?")
#: Words an encoder remembers before it drops those out of use.
REMEMBERED = 400_000
#: Texts decoded at once.
DECODED_ROWS = 1000


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, which jobs send to their tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class Tokens:
    """Tokens as bytes and the special tokens, which is all that decoding needs."""

    def __init__(self, file: dict):
        self.ids = {self.as_bytes(token): i for token, i in file["model"]["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in file.get("added_tokens", [])}
        self.bytes = {i: token for token, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}

    to_byte = {ord(letter): byte for byte, letter in byte_letters().items()}

    def as_bytes(self, token: str) -> bytes:
        return token.translate(self.to_byte).encode("latin-1")


class Vocabulary(Tokens):
    """Tokens as bytes, the merge that forms each of them, and the special tokens."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        super().__init__(file)
        self.longest = max(map(len, self.ids))
        #: (left, right) -> rank, and token -> (left, right, rank).
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = map(self.as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = self.ids[left], self.ids[right]
            self.ranks[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))


class TrieEncoder:
    """Encode distinct words along their trie.

    A sequence of tokens is the BPE encoding of its bytes exactly when every
    two neighbours stay apart, that is, when BPE over both would not merge
    across their border. So the encoding of a prefix ends in the one token t
    that stays apart from the last token of the prefix before t.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.apart: dict[int, bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one side of ``token`` while BPE builds it, each with the rank that ends it."""
        steps, until = [], float("inf")
        while True:
            steps.append((token, until))
            made = self.vocabulary.parts.get(token)
            if made is None:
                return steps[::-1]
            token, until = made[side], made[2]

    def stay_apart(self, left: int, right: int) -> bool:
        """True when BPE never merges across the border of these two tokens.

        Merges run by rank, and from the left among equal ranks.
        """
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self.vocabulary.ranks.get((x, y))
            if across is not None and across < x_until and across <= y_until:
                return False
            if i + 1 == len(a) and j + 1 == len(b):
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def __call__(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each distinct word.

        Sorted words are their trie in depth-first order: ``last`` and
        ``begin`` hold, for every node on the path to the current word, the
        last token of that prefix and where it begins. Moving on to the next
        word drops the nodes below their fork and keeps the shared ones.
        """
        ids, longest, apart, stay_apart = self.vocabulary.ids, self.vocabulary.longest, self.apart, self.stay_apart
        if len(apart) > REMEMBERED:
            apart.clear()
        found, path, last, begin = {}, b"", [-1], [0]
        for word in sorted(words):
            fork, most = 0, min(len(path), len(word))
            while fork < most and path[fork] == word[fork]:
                fork += 1
            del last[fork + 1 :], begin[fork + 1 :]
            for end in range(fork + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(word[start:end])
                    if token is not None:
                        before = last[start]
                        pair = before << 32 | token
                        fits = before < 0 or apart.get(pair)
                        if fits is None:
                            fits = apart[pair] = stay_apart(before, token)
                        if fits:
                            break
                last.append(token)
                begin.append(start)
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end = begin[end]
            found[word] = tokens[::-1]
            path = word
        return found


class LibraryEncoder:
    """Encode distinct words with the BPE model of the ``tokenizers`` library."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.letters = {byte: letter for byte, letter in byte_letters().items()}

    def __call__(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        model, letters = self.tokenizer.model, self.letters
        return {w: [t.id for t in model.tokenize(w.decode("latin-1").translate(letters))] for w in words}


class TextEncoder:
    """Encode whole texts, remembering the ids of words seen before.

    Only distinct pieces are handled one by one; splitting texts and putting
    their ids together are Arrow kernels over whole blocks.
    """

    def __init__(self, vocabulary: Vocabulary, encode_words: Callable[[Iterable[bytes]], dict[bytes, list[int]]]):
        self.special = special = vocabulary.special
        self.largest_id = max(vocabulary.bytes)
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.plain = all(re.search(r"[^A-Za-z.,:;!?]", token) for token in special)
        self.encode_words = encode_words
        self.known: dict[bytes | int, bytes] = {}

    @staticmethod
    def pieces(texts: pa.Array) -> pa.Array:
        """Each text's pieces, without the blank before all but the first."""
        pieces = pc.split_pattern(texts, " ")
        wide = pc.match_substring_regex(texts, WIDE)
        if not pc.any(wide).as_py():
            return pieces
        exact = pa.array([PIECE.split(text) for text in texts.filter(wide).to_pylist()], pieces.type)
        place = pc.if_else(wide, pc.add(pc.cumulative_sum(wide.cast(pa.int64())), len(texts) - 1), pa.array(np.arange(len(texts))))
        return pa.concat_arrays([pieces, exact]).take(place)

    def words(self, piece: str) -> list[bytes | int]:
        """The words of a piece as bytes; special tokens as their ids. A blank marks a first piece, which had none before it."""
        if self.plain and piece.isascii():  # most pieces are a word, or one and a mark
            if piece.isalpha():
                return [b" " + piece.encode()]
            if piece[-1:] in MARKS and piece[:-1].isalpha():
                return [b" " + piece[:-1].encode(), piece[-1:].encode()]
        piece = piece[1:] if piece[0:1] == " " else " " + piece
        if self.cut is None or not self.cut.search(piece):
            return [word.encode() for word in WORD.findall(piece)]
        parts: list[bytes | int] = []
        for part in self.cut.split(piece):
            parts += [self.special[part]] if part in self.special else [w.encode() for w in WORD.findall(part)]
        return parts

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces as little-endian 32-bit integers."""
        split = [self.words(piece) for piece in pieces]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:  # keep what is in use: the common words
            self.known = {word: self.known[word] for word in words.difference(new)}
        known = self.known
        known.update((i, pack("<I", i)) for i in new if isinstance(i, int))
        known.update((word, pack(f"<{len(ids)}I", *ids)) for word, ids in self.encode_words(w for w in new if isinstance(w, bytes)).items())
        return [known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words]) for words in split]

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """One array of ids per text, none of which is null."""
        split = self.pieces(texts.cast(pa.string()))
        starts = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
        flat = split.flatten()
        pieces = flat.dictionary_encode()
        firsts = pc.binary_join_element_wise(" ", flat.take(pa.array(starts[:-1])), "")
        codes = pieces.indices.to_numpy().copy()
        codes[starts[:-1]] = len(pieces.dictionary) + np.arange(len(firsts))
        collecting = gc.isenabled()
        gc.disable()  # nothing made here forms a cycle, and collections would walk all of it again and again
        encoded = self.encode_pieces([*pieces.dictionary.to_pylist(), *firsts.to_pylist()])
        if collecting:
            gc.enable()
        ids = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
        spread = pa.ListArray.from_arrays(pa.array(ends), ids).take(pa.array(codes))
        return pa.ListArray.from_arrays(pa.array(spread.offsets.to_numpy()[starts]), spread.values)


@lru_cache(maxsize=1)
def vocabulary_of(spec: str) -> Vocabulary:
    """The vocabulary of a tokenizer's JSON text; a Python worker keeps the latest one for its next tasks."""
    return Vocabulary(spec)


def text_encoder(spec: str) -> TextEncoder:
    """An encoder along tries for a tokenizer's JSON text. What it remembers of the texts goes with it, at the end of a task."""
    vocabulary = vocabulary_of(spec)
    return TextEncoder(vocabulary, TrieEncoder(vocabulary))


@lru_cache(maxsize=1)
def library_text_encoder(spec: str) -> TextEncoder:
    """An encoder that asks the ``tokenizers`` library. A Python worker keeps it, with the words it has seen, for its next tasks."""
    return TextEncoder(vocabulary_of(spec), LibraryEncoder(spec))


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids", keep_text: bool = True) -> DataFrame:
    """``docs`` with an array column ``ids`` of the byte-level BPE ids of each whole text.

    ``tokenizer`` is the JSON text from :func:`read_tokenizer`. Special tokens
    written out in a text are encoded as such; none are added. Null and empty
    texts give an empty array.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        encode = text_encoder(broadcast.value)

        return lambda texts: [encode(texts)]

    return map_texts(docs, text, [T.StructField(ids, T.ArrayType(T.IntegerType()))], compute, keep_text)


def token_bytes(vocabulary: Tokens) -> pa.Array:
    """The bytes of every id, by position; the last entry is empty and stands for ids outside the vocabulary."""
    return pa.array([vocabulary.bytes.get(i, b"") for i in range(max(vocabulary.bytes) + 2)], pa.binary())


@lru_cache(maxsize=1)
def decoding_table(spec: str) -> pa.Array:
    """:func:`token_bytes` of a tokenizer's JSON text. A Python worker that only decodes keeps nothing else of it."""
    file = json.loads(spec)
    return token_bytes(Tokens(file))


def decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The text of each array of ids."""
    flat = ids.flatten()
    unknown = len(tokens) - 1
    flat = pc.fill_null(pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, unknown)), flat, unknown), unknown)
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(flat)), b"")
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:  # some bytes form no character
        return pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())


def decode_documents(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each id array in column ``text``.

    Bytes that do not form a character become U+FFFD; ids outside the
    vocabulary and null ids give nothing, and a null array an empty text.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kept = [c for c in docs.columns if c != text]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(text, T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        tokens = decoding_table(broadcast.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                rows = batch.slice(start, DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), decode(rows.column(ids), tokens)], names=schema.names)
        batch = rows = None
        release_memory()

    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document its number of tokens and SHA-256 digests of its ids and of the text decoded from them."""
    from pyspark.sql import functions as F

    encoded = encode_documents(docs.select("doc_id", "text"), tokenizer, keep_text=False)
    return decode_documents(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
