"""Count a text's tokens without tokenizing the same words again and again.

A byte-level BPE tokenizer first cuts a text into pre-tokens and encodes each
on its own, so a text has as many tokens as its pre-tokens together. The
lengths of frequent pre-tokens are sent to every task as a compact hash table;
the others are encoded once by each worker, which remembers them. Pre-tokens
never leave the task that cut them.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import map_texts
from barkeep.llm.text import span_hashes

LETTER, NUMBER, SPACE, OTHER, END = range(5)

#: Endings that the tokenizer splits off after an apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")

TABLE_BITS = 20

#: Pre-tokens a worker remembers; beyond that it starts afresh.
REMEMBERED = 500_000


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kind = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def pre_tokens(chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every pre-token of texts that lie in a row, each followed by one character at ``ends`` that is not part of it.

    Pre-tokens are runs of letters, of digits or of other marks, each with the
    one blank before it. White space before a word is a pre-token but for its
    last character, which joins the word if it is a blank.
    """
    kind = _kinds()[chars]
    kind[ends] = END
    start = np.concatenate([[True], kind[1:] != kind[:-1]])
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < END) & (kind[1:] != SPACE))
    start[last_space] = True
    start[last_space[chars[last_space] == 32] + 1] = False
    quote = np.flatnonzero((chars[:-1] == ord("'")) & start[:-1] & (kind[1:] == LETTER))
    if len(quote):
        after = chars[quote + 1]
        size = np.isin(after, [ord(c) for c in SHORT_ENDINGS]).astype(np.int64)
        second = chars[np.minimum(quote + 2, len(chars) - 1)]
        for pair in LONG_ENDINGS:
            size[(after == ord(pair[0])) & (second == ord(pair[1])) & (kind[np.minimum(quote + 2, len(chars) - 1)] == LETTER)] = 2
        quote, size = quote[size > 0], size[size > 0]
        start[quote + 1] = False
        rest = quote + 1 + size
        start[rest[kind[rest] == LETTER]] = True
    start[ends] = True
    bounds = np.flatnonzero(start)
    inside = np.flatnonzero(kind[bounds] != END)
    return bounds[inside], bounds[inside + 1]


def load_tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Counter:
    """Counts tokens of texts in one worker."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.keys, self.lengths = np.zeros(2**TABLE_BITS, np.uint64), np.zeros(2**TABLE_BITS, np.uint16)
        self.met: dict[int, int] = {}

    def encoded_lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def cut(self, texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All texts as one string, the start, end and hash of each pre-token, and where each text ends."""
        whole = "\n".join(t or "" for t in texts.to_pylist()) + "\n"
        chars = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1) - 1
        starts, stops = pre_tokens(chars, ends)
        return whole, starts, stops, span_hashes(chars, starts, stops), ends

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; 0 for null. Texts with a special token's string go through the tokenizer as a whole."""
        if not len(texts):
            return np.zeros(0, np.int64)
        special = pa.array(np.zeros(len(texts), bool))
        for word in self.special:
            special = pc.or_(special, pc.fill_null(pc.match_substring(texts, word), False))
        special = np.flatnonzero(special.to_numpy(zero_copy_only=False))
        whole, starts, stops, hashes, ends = self.cut(texts)
        slot = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        lengths = np.where(self.keys[slot] == hashes, self.lengths[slot], 0).astype(np.int64)
        missing = np.flatnonzero(lengths == 0)
        if len(missing):
            keys, first, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
            known = [self.met.get(k) for k in keys.tolist()]
            new = [i for i, length in enumerate(known) if length is None]
            places = missing[first[new]]
            words = [whole[a:b] for a, b in zip(starts[places].tolist(), stops[places].tolist(), strict=True)]
            if len(self.met) > REMEMBERED:
                self.met.clear()
            for i, length in zip(new, self.encoded_lengths(words), strict=True):
                known[i] = self.met[int(keys[i])] = length
            lengths[missing] = np.array(known, np.int64)[again]
        total = np.concatenate([[0], np.cumsum(lengths)])
        upto = total[np.searchsorted(starts, ends)]
        counts = np.diff(upto, prepend=0)
        for row in special.tolist():
            counts[row] = self.encoded_lengths([texts[row].as_py()])[0]
        return counts


@cache
def _worker_counter(definition: str) -> Counter:
    """One counter per worker process, so that later tasks of the process find what earlier ones encoded."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Counter(Tokenizer.from_str(definition))


def frequent_lengths(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash table of the pre-tokens of some texts: each slot has the most frequent one that falls in it, and its length in tokens."""
    keys, lengths = np.zeros(2**TABLE_BITS, np.uint64), np.zeros(2**TABLE_BITS, np.uint16)
    counter = Counter(tokenizer)
    if texts:
        whole, starts, stops, hashes, _ = counter.cut(pa.array(texts, pa.string()))
        found, first, times = np.unique(hashes, return_index=True, return_counts=True)
        common = np.flatnonzero(times > 1)
        common = common[np.argsort(times[common])]
        words = [whole[a:b] for a, b in zip(starts[first[common]].tolist(), stops[first[common]].tolist(), strict=True)]
        own = np.array(counter.encoded_lengths(words), np.int64)
        fits = own < 2**16
        slot = (found[common] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        keys[slot[fits]], lengths[slot[fits]] = found[common][fits], own[fits]
    return keys, lengths


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",), text_column: str = "text", sampled_rows: int = 2000) -> DataFrame:
    """Tokens of each row's whole text, as the tokenizer in ``tokenizer_file`` counts them without adding any of its own.

    Columns: ``row`` (the columns in ``keep``), ``n_bytes`` (of the UTF-8 text)
    and ``n_tokens``. A null text has no bytes and no tokens. About
    ``sampled_rows`` texts decide which pre-tokens count as frequent; this
    affects the speed only.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    total = max(1, docs.count())
    drawn = F.pmod(F.xxhash64(F.col(text_column)), F.lit(2**30)) < int(min(1.0, sampled_rows / total) * 2**30)
    sample = [r[0] for r in docs.where(drawn & F.col(text_column).isNotNull()).select(text_column).limit(2 * sampled_rows).collect()]
    frequent = context.broadcast(frequent_lengths(load_tokenizer(tokenizer_file), sample))

    def start():
        counter = _worker_counter(definition.value)
        counter.keys, counter.lengths = frequent.value

        def count(texts: pa.Array) -> list[pa.Array]:
            return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(counter.count(texts), pa.int64())]

        return count

    return map_texts(docs, text_column, keep, start, "n_bytes long, n_tokens long")
