"""Byte-pair encoding by speculation: propose tokens, verify them together, merge only what fails.

Applying merges one by one is the slow way to find a word's tokens. Taking the
longest token that fits, again and again, is fast and nearly always gives the
same tokens. It does exactly if no two neighbouring tokens would merge across
their border, and that is checked for all words of a slice of texts at once.
Words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 256
#: Parts of text whose tokens a task remembers.
PARTS_KEPT = 500_000
#: The characters that stand for the 256 bytes in byte-level vocabularies: printable ones for
#: themselves, the others for the code points from 256 on.
BYTES = [chr(b) for b in (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))]
BYTES += [chr(256 + i) for i in range(256 - len(BYTES))]
#: Words with more letters are merged with a queue.
LONG_WORD = 200
NEVER = 2 ** 63 - 1
#: The token in a merge; its place among the merges is in the bits above.
TOKEN = 2 ** 32 - 1


def encode_texts(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: each text's token ids, without added begin and end tokens, truncation or padding.

    ``tokenizer_path`` names a ``.json`` file of the tokenizers library with a
    BPE model that marks the ends of words, readable where the job is started;
    Spark sends it to the executors. Special tokens written out in a text become
    those tokens, as in the library. One row is returned per input row, repeated
    rows and NULL ids included; NULL and empty texts have no tokens. Other
    columns are ignored.
    """
    file = _sent(documents, tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(file))
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                rows = batch[at:at + SLICE_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), encoder.encode([text.as_py() or b"" for text in rows.column(1)])], ["doc_id", "ids"])

    kind = dict(documents.dtypes)[id_col]
    return documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids, text)`` for rows ``(doc_id, ids)``: the text that the library decodes, special tokens included."""
    file = _sent(encoded, tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _decoder(SparkFiles.get(file))
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                rows = batch[at:at + SLICE_ROWS]
                yield pa.RecordBatch.from_arrays([*rows.columns, decode(rows.column(1))], ["doc_id", "ids", "text"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


@cache
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(path)


def _sent(rows: DataFrame, tokenizer_path: str) -> str:
    rows.sparkSession.sparkContext.addFile(tokenizer_path)
    return tokenizer_path.rpartition("/")[2]


def _decoder(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    if tokenizer.decoder is not None:
        return lambda ids: pa.array(
            [None if i is None else tokenizer.decode(i, skip_special_tokens=False) for i in ids.to_pylist()], pa.string())
    by_id = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())

    def decode(ids: pa.ListArray) -> pa.Array:
        flat = tokens.take(ids.flatten())
        ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), " ")

    return decode


class Merges:
    """The merges of a BPE model, in the order in which they apply."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values()) + 1
        #: By token: the place of the merge that makes it (-1 for single characters), and its two parts.
        self.made, self.first, self.second = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.by_pair: dict[tuple[int, int], int] = {}
        for place, (a, b) in enumerate(merges):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.by_pair.setdefault((left, right), place << 32 | whole)
            self.made[whole], self.first[whole], self.second[whole] = place, left, right
        self.size = size
        pairs = np.array([a * size + b for a, b in self.by_pair] or [-1], np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.places = np.array([merge >> 32 for merge in self.by_pair.values()] or [NEVER], np.int64)[order]
        self.sound = self._sound()

    def _sound(self) -> np.ndarray:
        """Tokens that their own text merges into. Only these may be proposed without a further look."""
        made = np.flatnonzero(self.made >= 0)
        made = made[np.argsort(self.made[made])]
        apart = self.stay_apart(self.first[made], self.second[made], self.made[made])
        sound = np.ones(self.size, bool)
        for token, a, b, fits in zip(made.tolist(), self.first[made].tolist(), self.second[made].tolist(), apart.tolist()):
            # A part that is made later than the whole upsets the order in which the check undoes merges.
            sound[token] = fits and sound[a] and sound[b] and max(self.made[a], self.made[b]) < self.made[token]
        return sound

    def letters(self, token: int) -> list[int]:
        """The single characters that a token is made of, as tokens."""
        if self.made[token] < 0:
            return [token]
        return self.letters(self.first[token]) + self.letters(self.second[token])

    def place(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of the merge that joins each pair, ``NEVER`` if there is none."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.places[at], NEVER)

    def stay_apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge before ``until`` crosses the border between two neighbouring tokens.

        The merges that made both tokens are undone from the last to the first.
        At each step, the parts at the border must not merge before one of them
        was merged into its own token.
        """
        apart, at = np.ones(len(left), bool), np.arange(len(left))
        left_until = right_until = np.broadcast_to(np.asarray(until, np.int64), left.shape)
        while len(at):
            place = self.place(left, right)
            # Of equal merges the left one comes first.
            crossed = (place < left_until) & (place <= right_until)
            apart[at[crossed]] = False
            made_left, made_right = self.made[left], self.made[right]
            undo_left = made_left > made_right
            left_until, right_until = np.where(undo_left, made_left, left_until), np.where(undo_left, right_until, made_right)
            left, right = np.where(undo_left, self.second[left], left), np.where(undo_left, right, self.first[right])
            go_on = ~crossed & (np.maximum(made_left, made_right) >= 0)
            at, left, right, left_until, right_until = (x[go_on] for x in (at, left, right, left_until, right_until))
        return apart

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merges one by one: the earliest first, of equal ones the leftmost."""
        if len(tokens) > LONG_WORD:
            return self._merge_long(tokens)
        look = self.by_pair.get
        found = [look(pair, NEVER) for pair in zip(tokens, tokens[1:])]
        while found and (earliest := min(found)) != NEVER:
            i = found.index(earliest)
            tokens[i:i + 2] = [earliest & TOKEN]
            del found[i]
            if i:
                found[i - 1] = look((tokens[i - 1], tokens[i]), NEVER)
            if i < len(found):
                found[i] = look((tokens[i], tokens[i + 1]), NEVER)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """The same with a queue of merges, whose time hardly grows faster than the word."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting: list[tuple[int, int, tuple[int, int]]] = []

        def look(i: int) -> None:
            if i >= 0 and after[i] < len(tokens):
                pair = tokens[i], tokens[after[i]]
                if pair in self.by_pair:
                    heapq.heappush(waiting, (self.by_pair[pair], i, pair))

        for i in range(len(tokens)):
            look(i)
        while waiting:
            merge, i, pair = heapq.heappop(waiting)
            j = after[i]
            if j >= len(tokens) or (tokens[i], tokens[j]) != pair:
                continue  # one of the two has been merged since
            tokens[i], tokens[j] = merge & TOKEN, -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            look(before[i])
            look(i)
        return [t for t in tokens if t >= 0]


class Prefixes:
    """Finds the longest token at many places of many words at once, letter by letter."""

    def __init__(self, tokens: dict[int, list[int]]):
        """``tokens`` gives the letters of each token, which are tokens themselves."""
        self.letters = max(tokens) + 1
        steps: dict[int, int] = {}
        ends = {}
        for token, letters in tokens.items():
            node = 0
            for letter in letters:
                node = steps.setdefault(node * self.letters + letter, len(steps) + 1)
            ends[node] = token
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[s] for s in self.steps.tolist()], np.int64)
        self.token = np.full(len(steps) + 1, -1)
        self.token[list(ends)] = list(ends.values())

    def longest_matches(self, letters: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' numbers and the tokens that cover them, for words that end before ``ends`` in ``letters``."""
        word, at = np.arange(len(ends)), np.r_[0, ends[:-1]].astype(np.int64)[:len(ends)]
        words, tokens = [], []
        while len(word):
            token, length = letters[at].copy(), np.ones(len(at), np.int64)
            open_, node, depth = np.arange(len(at)), np.zeros(len(at), np.int64), 0
            while len(open_):
                step = node * self.letters + letters[at[open_] + depth]
                found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                known = self.steps[found] == step
                open_, node, depth = open_[known], self.nodes[found[known]], depth + 1
                whole = self.token[node] >= 0
                token[open_[whole]], length[open_[whole]] = self.token[node[whole]], depth
                more = at[open_] + depth < ends[word[open_]]
                open_, node = open_[more], node[more]
            words.append(word)
            tokens.append(token)
            at = at + length
            rest = at < ends[word]
            word, at = word[rest], at[rest]
        words, tokens = np.concatenate([*words, word]), np.concatenate([*tokens, word])
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]


class Encoder(dict):
    """Encodes texts; remembers the tokens of every part of text between white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model, added = file["model"], file["added_tokens"]
        self.suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.suffix or model.get("continuing_subword_prefix"):
            raise ValueError("only BPE models that mark the ends of words, and nothing else, are supported")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens must stand for exactly their text")
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        vocabulary = model["vocab"]
        self.merges = Merges(vocabulary, [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        #: The token of each letter, by its code point, inside and at the end of a word.
        self.inner, self.last = (np.full(max(map(ord, BYTES)) + 1, -1, np.int64) for _ in range(2))
        for letter in BYTES:
            self.inner[ord(letter)], self.last[ord(letter)] = vocabulary[letter], vocabulary[letter + self.suffix]
        self.prefixes = Prefixes({t: self.merges.letters(t) for t in vocabulary.values()})
        self.special = {t["content"]: t["id"] for t in added}
        found = "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.specials = re.compile(f"({found})") if found else None
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.tokens, self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """The token ids of UTF-8 texts. White space never is part of a token, so the parts between it are looked up."""
        if len(self) > PARTS_KEPT:
            self.forget()
        parts = [text.split() for text in texts]
        new = list({part for some in parts for part in some if part not in self})
        if new:
            self._learn(new)
        which = np.fromiter((self[part] for some in parts for part in some), np.int64)
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
        ids = self.tokens[np.repeat(self.starts[which], sizes) + within]
        borders = np.r_[0, ends][np.r_[0, np.cumsum([len(some) for some in parts], dtype=np.int64)]]
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids, pa.int32()))

    def _learn(self, parts: list[bytes]) -> None:
        """Find the tokens of new parts of text, all of them together."""
        words: dict[str, int] = {}
        made_of = self._words([part.decode() for part in parts], words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        letters = self.inner[codes]
        letters[ends - 1] = self.last[codes[ends - 1]]
        word, tokens = self.prefixes.longest_matches(letters, ends)

        inside = word[1:] == word[:-1]
        apart = self.merges.stay_apart(tokens[:-1][inside], tokens[1:][inside])
        failed = np.zeros(len(words), bool)
        failed[word[1:][inside][~apart]] = failed[word[~self.merges.sound[tokens]]] = True
        found = [t.tolist() for t in np.split(tokens, np.flatnonzero(~inside) + 1)] if words else []
        for i in np.flatnonzero(failed).tolist():
            found[i] = self.merges.merge(letters[ends[i - 1] if i else 0:ends[i]].tolist())

        ids = [found[some[0]] if len(some) == 1 and some[0] >= 0 else
               [t for w in some for t in (found[w] if w >= 0 else (-w - 1,))] for some in made_of]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.update(zip(parts, range(len(self), len(self) + len(parts))))
        self.starts = np.r_[self.starts, len(self.tokens) + np.cumsum(sizes) - sizes]
        self.sizes = np.r_[self.sizes, sizes]
        self.tokens = np.r_[self.tokens, np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))]

    def _words(self, parts: list[str], words: dict[str, int]) -> list[list[int]]:
        """Each part's words as their numbers in ``words``, special tokens as ``-id - 1``."""
        found: list[list[int]] = [[] for _ in parts]
        plain = [i for i, part in enumerate(parts) if len(part.split()) == 1 and not (
            self.specials and self.specials.search(part))]
        for at in range(0, len(plain), 500):
            some = plain[at:at + 500]
            # One call for many parts: white space, which no word holds, keeps them apart.
            text = self._normal(" ".join([parts[i] for i in some]))
            starts = np.flatnonzero(np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32) == 32)
            if len(starts) != len(some):
                plain[at:at + 500] = [None] * len(some)
                continue
            pieces = self.splitter.pre_tokenize_str(text)
            owners = np.searchsorted(starts, [start for _, (start, _) in pieces], "right") - 1
            for (word, _), owner in zip(pieces, owners.tolist()):
                found[some[owner]].append(words.setdefault(word, len(words)))
        for i in set(range(len(parts))).difference(plain):
            for text in self.specials.split(parts[i]) if self.specials else [parts[i]]:
                if text in self.special:
                    found[i].append(-self.special[text] - 1)
                elif text:
                    found[i] += [words.setdefault(w, len(words)) for w, _ in self.splitter.pre_tokenize_str(self._normal(text))]
        return found

    def _normal(self, text: str) -> str:
        return self.normalizer.normalize_str(text) if self.normalizer else text
