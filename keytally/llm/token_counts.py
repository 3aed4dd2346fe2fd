"""Count a text's tokens with a transducer compiled from a byte-level BPE vocabulary.

The transducer reads characters.  Its state holds what later characters can
still change: the kind of the current word and, for every vocabulary entry that
may be under way, where it began and what came before it.  Each transition says
how many tokens more, or fewer, the text has with one more character, so a
text's tokens are the sum along its path.  States and transitions are compiled
when a text first needs them.

A batch is one stream of characters, cut into chunks of one length that all run
side by side from the start state.  The chunks' state maps are then composed: a
chunk whose predecessor ends in another state runs again from there until it
meets its earlier path, which is soon, as states forget what lies behind them.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keytally.llm.columns import with_text_columns
from keytally.llm.packing import _byte_letters
from keytally.sources.lines import read_table

CHUNK = 256
BLOCK = 1 << 20
#: Compiled states kept between batches; beyond them, compiling starts anew.
STATES_KEPT = 250_000
#: Symbols of the stream that are no characters: a text's end, and a special token.
END, SPECIAL = 0x110000, 0x110001
SYMBOL_BITS = 21
#: Endings that form a word with the apostrophe before them.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NEVER = 1 << 30
_SPREAD = 0x9E3779B97F4A7C15


class MergeRules:
    """How byte pairs merge into vocabulary entries, one byte at a time.

    A state is the last token so far and the entries under way: ``(node in the
    vocabulary's trie, token before it, tokens up to there less tokens now)``.
    """

    START = (-1, ())

    def __init__(self, model: dict):
        byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
        vocabulary = model["vocab"]
        self.merges, self.parts = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self.merges[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (*pair, rank))
        self.children, self.token = [{}], [-1]
        for letters, token in vocabulary.items():
            node = 0
            for byte in map(byte_of.__getitem__, letters):
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(-1)
                node = self.children[node][byte]
            self.token[node] = token
        self.edges, self.fitting = ({}, {}), {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at one side of a token while it is built, and the merge that ends each."""
        pieces = self.edges[side].get(token)
        if pieces is None:
            pieces, piece = [(token, _NEVER)], token
            while piece in self.parts:
                rank = self.parts[piece][2]
                piece = self.parts[piece][side]
                pieces.append((piece, rank))
            self.edges[side][token] = pieces = pieces[::-1]
        return pieces

    def _fits(self, before: int, token: int) -> bool:
        """Whether merging leaves the two tokens apart when they stand side by side."""
        known = self.fitting.get((before, token))
        if known is None:
            known = self.fitting[before, token] = self._stay_apart(self._edge(before, 1), self._edge(token, 0))
        return known

    def _stay_apart(self, ends: list, starts: list) -> bool:
        i = j = 0
        while True:
            (end, end_merged), (start, start_merged) = ends[i], starts[j]
            rank = self.merges.get((end, start), _NEVER)
            if rank < end_merged and rank <= start_merged and rank < _NEVER:
                return False
            if end_merged == start_merged == _NEVER:
                return True
            if end_merged <= start_merged:
                i += 1
            else:
                j += 1

    def read(self, state: tuple, data: bytes) -> tuple[tuple, int]:
        """The state after ``data`` and the change in the number of tokens."""
        total = 0
        for byte in data:
            last, under_way = state
            reached = [(self.children[node][byte], before, lead) for node, before, lead in (*under_way, (0, last, 0))
                       if byte in self.children[node]]
            token, more = next((self.token[node], lead + 1) for node, before, lead in reached
                               if self.token[node] >= 0 and (before < 0 or self._fits(before, self.token[node])))
            state = token, tuple((node, before, lead - more) for node, before, lead in reached if self.children[node])
            total += more
        return state, total


class TokenCounter:
    """Numbers of tokens of texts, as the vocabulary file's own tokenizer makes them."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        splitter, model, added = spec["pre_tokenizer"] or {}, spec["model"], spec["added_tokens"]
        odd = [key for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
               if model.get(key)]
        odd += [key for token in added for key in ("single_word", "lstrip", "rstrip", "normalized") if token[key]]
        if (splitter.get("type"), model["type"]) != ("ByteLevel", "BPE") or splitter["add_prefix_space"] or odd or \
                not splitter["use_regex"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.rules = MergeRules(model)
        self.kinds: dict[str, str] = {}
        self._restart()

    def _restart(self) -> None:
        self.rules.fitting.clear()
        self.states = [("start",)]
        self.ids = {self.states[0]: 0}
        self._resize(1 << 16)

    def _resize(self, size: int) -> None:
        """An empty hash table of transitions: state and symbol, next state, tokens more."""
        self.n_transitions, self.shift = 0, 65 - size.bit_length()
        self.keys = np.full(size, -1, np.int64)
        self.next, self.more = np.zeros(size, np.int32), np.zeros(size, np.int32)

    # -- the automaton -----------------------------------------------------

    def _kind(self, char: str) -> str:
        """Letter, number, space or other, as the tokenizer's own splitter sees it."""
        kind = self.kinds.get(char)
        if kind is None:
            pieces = {known: self.tokenizer.pre_tokenizer.pre_tokenize_str(first + char)
                      for known, first in (("letter", "a"), ("number", "1"), ("other", "!"))}
            kind = self.kinds[char] = next((k for k, found in pieces.items() if len(found) == 1), "space")
        return kind

    def _begin(self, char: str) -> tuple[tuple, int]:
        """State after the first character of a word."""
        merged, more = self.rules.read(MergeRules.START, char.encode())
        kind = self._kind(char)
        if kind == "space":
            return ("space", MergeRules.START, char), more
        return ("apostrophe", "") if char == "'" else (kind, merged), more

    def _after(self, state: tuple, char: str) -> tuple[tuple, int]:
        """Next state, and the change in the number of tokens if the text ended here."""
        mode, read = state[0], self.rules.read
        if mode == "start":
            return self._begin(char)
        if mode == "apostrophe":
            return self._after_apostrophe(state[1], char)
        kind = self._kind(char)
        if mode != "space":
            if kind != mode:
                return self._begin(char)
            merged, more = read(state[1], char.encode())
            return (mode, merged), more
        # The last of several spaces stands apart if a word follows; a plain one joins that word.
        _, earlier, last = state
        merged, tokens_of_last = read(earlier, last.encode())
        if kind == "space":
            return ("space", merged, char), read(merged, char.encode())[1]
        alone, tokens_alone = read(MergeRules.START, last.encode())
        if last == " ":
            merged, more = read(alone, char.encode())
            return (kind, merged), tokens_alone + more - tokens_of_last
        after, more = self._begin(char)
        return after, tokens_alone + more - tokens_of_last

    def _after_apostrophe(self, ending: str, char: str) -> tuple[tuple, int]:
        """A word that began with an apostrophe: perhaps a contraction such as ``'re``."""
        read = self.rules.read
        apostrophe, tokens = read(MergeRules.START, b"'")
        letters, more = read(MergeRules.START, ending.encode()) if ending else (None, 0)
        if ending + char in CONTRACTIONS:
            return ("start",), read(apostrophe, (ending + char).encode())[1] - more
        if ending:
            return self._after(("letter", letters), char)
        if any(c.startswith(char) for c in CONTRACTIONS):
            return ("apostrophe", char), read(MergeRules.START, char.encode())[1]
        return self._after(("other", apostrophe), char)

    def _compile(self, key: int) -> None:
        """Add the transition of one state and symbol."""
        if 3 * self.n_transitions > len(self.keys):
            held = self.keys >= 0
            old = self.keys[held].tolist(), self.next[held].tolist(), self.more[held].tolist()
            self._resize(4 * len(self.keys))
            for transition in zip(*old):
                self._put(*transition)
        symbol = key & ((1 << SYMBOL_BITS) - 1)
        if symbol in (END, SPECIAL):
            after, more = self.states[0], int(symbol == SPECIAL)
        else:
            after, more = self._after(self.states[key >> SYMBOL_BITS], chr(symbol))
        at = self.ids.setdefault(after, len(self.states))
        if at == len(self.states):
            self.states.append(after)
        self._put(key, at, more)

    # -- its table ---------------------------------------------------------

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(_SPREAD)) >> np.uint64(self.shift)).view(np.int64)

    def _put(self, key: int, after: int, more: int) -> None:
        slot = (key * _SPREAD % 2**64) >> self.shift
        while self.keys[slot] >= 0:
            slot = (slot + 1) % len(self.keys)
        self.keys[slot], self.next[slot], self.more[slot] = key, after, more
        self.n_transitions += 1

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Where each transition is kept; missing ones are compiled first."""
        slots = self._slots(keys)
        seeking = np.flatnonzero(self.keys[slots] != keys)
        while len(seeking):
            missing = self.keys[slots[seeking]] < 0
            if missing.any():
                for key in np.unique(keys[seeking[missing]]).tolist():
                    self._compile(key)
                return self._find(keys)
            slots[seeking] = (slots[seeking] + 1) % len(self.keys)
            seeking = seeking[self.keys[slots[seeking]] != keys[seeking]]
        return slots

    # -- running it --------------------------------------------------------

    def _run(self, symbols: np.ndarray, entry: int) -> tuple[np.ndarray, int]:
        """Change in tokens at every symbol from state ``entry`` on, and the last state."""
        lanes = -(-len(symbols) // CHUNK)
        steps = np.full(lanes * CHUNK, END, np.int64)
        steps[:len(symbols)] = symbols
        steps = np.ascontiguousarray(steps.reshape(lanes, CHUNK).T)
        path, more = np.full((CHUNK, lanes), -1, np.int32), np.zeros((CHUNK, lanes), np.int32)
        running, began = np.arange(lanes), np.zeros(lanes, np.int64)
        began[0] = entry
        while len(running):
            now = began[running]
            for step in range(CHUNK):
                found = self._find((now << SYMBOL_BITS) | steps[step, running])
                now = self.next[found].astype(np.int64)
                more[step, running] = self.more[found]
                apart = now != path[step, running]
                if not apart.all():
                    running, now = running[apart], now[apart]
                    if not len(running):
                        break
                path[step, running] = now
            left = np.append(entry, path[-1, :-1]).astype(np.int64)
            running = np.flatnonzero(left != began)
            began = left
        at = len(symbols) - 1
        return more.T.reshape(-1)[:len(symbols)], int(path[at % CHUNK, at // CHUNK])

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        pieces, marks, first = [], [], []
        for text in texts:
            first.append(len(pieces))
            parts = self.special.split(text) if self.special else [text]
            pieces += parts
            marks += [SPECIAL] * (len(parts) - 1) + [END]
        ends = np.cumsum([len(piece) + 1 for piece in pieces], dtype=np.int64)
        symbols = np.zeros(ends[-1] if len(ends) else 0, np.uint32)
        held = np.ones(len(symbols), bool)
        held[ends - 1] = False
        symbols[held] = np.frombuffer("".join(pieces).encode("utf-32-le", "replace"), np.uint32)
        symbols[~held] = marks
        more, state = np.zeros(len(symbols), np.int32), 0
        for at in range(0, len(symbols), BLOCK):
            if len(self.states) > STATES_KEPT:
                open_state = self.states[state]
                self._restart()
                state = self.ids.setdefault(open_state, len(self.states))
                self.states += [open_state] * (state == len(self.states))
            more[at:at + BLOCK], state = self._run(symbols[at:at + BLOCK], state)
        starts = np.append(0, ends)[first] if texts else np.zeros(0, np.int64)
        return np.add.reduceat(more, starts, dtype=np.int64) if texts else np.zeros(0, np.int64)


@cache
def token_counter(path: str) -> TokenCounter:
    """One compiled transducer per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of the whole text.

    A null or empty text has none.  A special token's string inside a text
    counts as that token.  Repeated rows are counted each; an input column named
    ``n_tokens`` is replaced.  A very long text runs as many chunks at once.
    """

    def start():
        counter = token_counter(tokenizer_file)

        def compute(texts: pa.Array) -> dict:
            counts, some, size = [], [], 0
            for text in texts:
                some.append(text.as_py().decode("utf-8", "replace"))
                size += len(some[-1])
                if size > BLOCK:
                    counts.append(counter.count(some))
                    some, size = [], 0
            return {"n_tokens": np.concatenate([*counts, counter.count(some)])}
        return compute

    return with_text_columns(docs, text_col, "n_tokens long", start)


def token_report(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")),
                        tokenizer_file).select("doc_id", "n_bytes", "n_tokens",
                                               (F.col("n_tokens") > limit).alias("over_limit"))
