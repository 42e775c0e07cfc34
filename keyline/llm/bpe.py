"""Byte-pair encoding and decoding of whole documents with a given vocabulary.

Words are encoded by the contiguous rank array method: the parts of a word and
the merge ranks of adjacent parts lie in two arrays; the lowest rank is found
by scanning, the boundary it names is deleted, and the ranks of the two
neighbouring pairs are refreshed, until no pair has a rank.  All distinct
words of a batch with the same number of parts are handled as one matrix, so
one scan serves many words.  Words of over ``LONG`` bytes use a heap instead,
which gives the same parts without rescanning.

Vocabulary files are in the JSON format of the ``tokenizers`` library, and
the ids equal that library's (without special tokens being added; special
tokens written out in a text do become their ids, as there).
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from keyline.llm.batches import text_slices

#: Words of more bytes than this are merged with a heap.
LONG = 200
#: Marks the first piece of a text, which has no space before it.
MARK = "\0\0"
NO_RANK = np.int32(2**31 - 1)
_SLOTS = 1 << 20


def _byte_chars() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def load_vocabulary(path: str) -> dict:
    """Read a BPE tokenizer file into arrays that can be shipped to tasks.

    The result is bounded by the vocabulary (about 1 MB for 50,000 tokens).
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, vocab = spec["model"], spec["model"]["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    chars = _byte_chars()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    of_char = {c: b for b, c in enumerate(chars)}
    spelled = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]))
    for token, i in vocab.items():
        body = token.removesuffix(suffix) if suffix else token
        spelled[i] = bytes(of_char[c] for c in body) if all(c in of_char for c in body) else body.encode()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    for token, i in special.items():
        spelled[i] = token.encode()
    split = json.dumps(spec.get("pre_tokenizer"))
    return {
        "inner": np.array([vocab[c] for c in chars], np.int32),
        "last": np.array([vocab[c + suffix] for c in chars], np.int32),
        "left": np.array([vocab[a] for a, _ in pairs], np.int64),
        "right": np.array([vocab[b] for _, b in pairs], np.int64),
        "merged": np.array([vocab[a + (b)] if not suffix else vocab[a.removesuffix(suffix) + b] for a, b in pairs], np.int32),
        "spelled": spelled,
        "special": special,
        "spaced": '"use_regex": true' in split,
    }


#: How texts fall into words before merging: with the space before a word kept, or dropped.
SPACED_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
BARE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"


class Encoder:
    """Encodes batches of texts; one per task, made from ``load_vocabulary``'s arrays."""

    def __init__(self, vocabulary: dict):
        self.v = vocabulary
        self.words = regex.compile(SPACED_WORDS if vocabulary["spaced"] else BARE_WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary["special"])) + ")") if vocabulary["special"] else None
        keys = vocabulary["left"] << 20 | vocabulary["right"]
        self.keys, self.ranks = np.full(_SLOTS, -1, np.int64), np.full(_SLOTS, NO_RANK, np.int32)
        slot, todo, self.probes = self._slot(keys), np.arange(len(keys)), 0
        while len(todo):
            at = slot[todo]
            free = self.keys[at] < 0
            self.keys[at[free][::-1]] = keys[todo[free]][::-1]
            placed = self.keys[at] == keys[todo]
            self.ranks[at[placed]] = todo[placed]
            todo = todo[~placed]
            slot[todo] = (slot[todo] + 1) % _SLOTS
            self.probes += 1
        self.pair_ranks = None

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 20 | right
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ranks[slot], NO_RANK)
        for step in range(1, self.probes):
            at = (slot + step) % _SLOTS
            hit = self.keys[at] == keys
            out[hit] = self.ranks[at[hit]]
        return out

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words (none empty), one after another, and the number for each word."""
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        flat = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        counts = np.zeros(len(words), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        at = int(np.searchsorted(-sizes[order], -LONG))
        for w in order[:at].tolist():
            ids = self._merge_long(words[w].as_py().encode())
            counts[w] = len(ids)
            done.append((np.array([w]), ids[None]))
        who = np.empty(0, np.int64)
        for width in range(LONG, 0, -1):
            if not len(who):
                ids, ranks = np.empty((0, width), np.int32), np.empty((0, width - 1), np.int32)
            upto = int(np.searchsorted(-sizes[order], -width, side="right"))
            if upto > at:
                new, at = order[at:upto], upto
                raw = flat[starts[new][:, None] + np.arange(width)]
                parts = self.v["inner"][raw]
                parts[:, -1] = self.v["last"][raw[:, -1]]
                who, ids = np.concatenate([who, new]), np.concatenate([ids, parts])
                ranks = np.concatenate([ranks, self._rank(parts[:, :-1], parts[:, 1:])])
            if not len(who):
                continue
            if width == 1:
                done.append((who, ids))
                counts[who] = 1
                break
            place = ranks.argmin(1)
            best = ranks[np.arange(len(who)), place]
            over = best == NO_RANK
            if over.any():
                done.append((who[over], ids[over]))
                counts[who[over]] = width
                who, ids, ranks, place, best = who[~over], ids[~over], ranks[~over], place[~over], best[~over]
            row = np.arange(len(who))
            ids[row, place] = self.v["merged"][best]
            keep = np.ones(ids.shape, bool)
            keep[row, place + 1] = False
            ids = ids[keep].reshape(len(who), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[row, place] = False
            ranks = ranks[keep].reshape(len(who), width - 2)
            r = row[place > 0]
            ranks[r, place[r] - 1] = self._rank(ids[r, place[r] - 1], ids[r, place[r]])
            r = row[place < width - 2]
            ranks[r, place[r]] = self._rank(ids[r, place[r]], ids[r, place[r] + 1])
        ends = np.cumsum(counts)
        out = np.empty(int(ends[-1]) if len(words) else 0, np.int32)
        for w, parts in done:
            out[(ends[w] - counts[w])[:, None] + np.arange(parts.shape[1])] = parts
        return out, counts

    def _merge_long(self, word: bytes) -> np.ndarray:
        if self.pair_ranks is None:
            self.pair_ranks = {p: r for r, p in reversed([*enumerate(zip(self.v["left"].tolist(), self.v["right"].tolist()))])}
        ids = self.v["inner"][np.frombuffer(word, np.uint8)].tolist()
        ids[-1] = int(self.v["last"][word[-1]])
        n, ranks = len(ids), self.pair_ranks
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(n - 1) if (r := ranks.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = int(self.v["merged"][r]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (r := ranks.get((ids[x], ids[y]))) is not None:
                    heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([x for x in ids if x >= 0], np.int32)

    def _pieces(self, text: str) -> list[tuple]:
        """Cut a text where no word can span: (piece,), or (special token, its id)."""
        if self.specials and "<" in text and self.specials.search(text):
            out: list[tuple] = []
            for k, part in enumerate(self.specials.split(text)):
                out += [(part, self.v["special"][part])] if k % 2 else self._pieces(part) if part else []
            return out
        return [(x,) for x in regex.split(r"(?<=\P{White_Space})(?= )", text)]

    def _codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, list[tuple]]:
        """Codes of the pieces of all texts, the end of each text among them, and the distinct pieces.

        Nearly all texts are cut at single spaces by Arrow.  Texts with runs of
        spaces, a space at the end, special tokens or characters whose case
        depends on their neighbours are cut one by one.
        """
        odd = pc.ends_with(texts, " ")
        for mark in ("  ", MARK, *self.v["special"]):
            odd = pc.or_(odd, pc.match_substring(texts, mark))
        if not self.v["spaced"]:
            odd = pc.or_(odd, pc.match_substring_regex(texts, r"[\p{M}\x{130}]"))
        odd = odd.to_numpy(zero_copy_only=False)
        even = texts.filter(pa.array(~odd))
        even = pc.binary_join_element_wise(MARK, even, "") if self.v["spaced"] else pc.utf8_lower(even)
        split = pc.split_pattern(even, " ")
        coded = split.flatten().dictionary_encode()
        index: defaultdict = defaultdict()
        index.default_factory = index.__len__
        own = [[index[x] for x in self._pieces(t)] for t in texts.filter(pa.array(odd)).to_pylist()]
        codes = np.concatenate([coded.indices.to_numpy(), len(coded.dictionary) + np.array([c for x in own for c in x], np.int64)]).astype(np.int64)
        sizes = np.concatenate([pc.list_value_length(split).to_numpy(zero_copy_only=False), [len(x) for x in own]]).astype(np.int64)
        place = np.empty(len(texts), np.int64)
        place[np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])] = np.arange(len(texts))
        codes, ends = gather(codes, np.cumsum(sizes), place)
        return codes, ends, coded.dictionary, [*index]

    def _words(self, piece: str | tuple) -> list[str]:
        """The words of one piece, found by the vocabulary's own pattern."""
        if type(piece) is tuple:
            if len(piece) == 2:
                return ["\0"]
            piece = piece[0]
        elif piece[:2] == MARK:
            piece = piece[2:]
        elif self.v["spaced"]:
            piece = " " + piece
        if not self.v["spaced"]:
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return self.words.findall(piece)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts (without nulls) by their distinct pieces.

        Returns (codes, ends, ids, id_ends): the pieces of all texts as codes,
        the end of each text among them, the ids of all distinct pieces, and
        the end of each piece among those.
        """
        codes, ends, pieces, odd = self._codes(texts)
        # Most pieces are letters, perhaps with ASCII punctuation behind; the pattern finds the others' words.
        found = pc.extract_regex(pieces, r"^(?P<word>[A-Za-zÀ-ÖØ-öø-ʯ]+)(?P<sign>[!-/:-@\[-`{-~]*)$")
        plain = pc.is_valid(found).to_numpy(zero_copy_only=False)
        word = pc.struct_field(found, "word").filter(pa.array(plain))
        sign = pc.struct_field(found, "sign").filter(pa.array(plain))
        signed = pc.not_equal(sign, "").to_numpy(zero_copy_only=False)
        others = [self._words(x) for x in [*pieces.filter(pa.array(~plain)).to_pylist(), *odd]]
        flat = pa.array([w for x in others for w in x], pa.string())
        word = pc.binary_join_element_wise(" ", word, "") if self.v["spaced"] else word
        words = pa.concat_arrays([word, sign.filter(pa.array(signed)), flat]).dictionary_encode()
        which = np.concatenate([np.flatnonzero(plain), np.flatnonzero(plain)[signed], np.repeat(np.concatenate([np.flatnonzero(~plain), np.arange(len(pieces), len(pieces) + len(odd))]), [len(x) for x in others]).astype(np.int64)])
        order = np.argsort(which, kind="stable")
        parts = words.indices.to_numpy()[order]
        part_ends = np.searchsorted(which[order], np.arange(len(pieces) + len(odd)), side="right")
        word_ids, sizes = self.merge(words.dictionary)
        ids, id_ends = gather(word_ids, np.cumsum(sizes), parts)
        id_ends = np.concatenate([[0], id_ends])[part_ends]
        for k, piece in enumerate(odd, len(pieces)):
            if len(piece) == 2:
                ids[id_ends[k] - 1] = piece[1]
        return codes, ends, ids, id_ends


def gather(values: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay out the runs of ``values`` that ``codes`` name, one after another, with their ends."""
    if not len(codes):
        return values[:0], np.empty(0, np.int64)
    sizes = np.diff(ends, prepend=0)[codes]
    out_ends = np.cumsum(sizes)
    at = np.repeat((ends[codes] - out_ends), sizes)
    at += np.arange(len(at))
    return values[at], out_ends


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode each ``text`` of ``docs`` and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded text in UTF-8).  Null
    and empty texts have no tokens; repeated rows give repeated results;
    other columns are ignored.
    """
    vocabulary = load_vocabulary(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, spelled = Encoder(vocabulary), vocabulary["spelled"]
        digits = [str(i) for i in range(len(spelled))]
        for batch in text_slices(batches, "text"):
            codes, ends, ids, id_ends = encoder.encode(pc.fill_null(batch.column("text"), ""))
            flat, cuts = ids.tolist(), [0, *id_ends.tolist()]
            shown, decoded = [], []
            for a, b in zip(cuts, cuts[1:]):
                piece = flat[a:b]
                shown.append(",".join([digits[i] for i in piece]))
                decoded.append(b"".join([spelled[i] for i in piece]))
            counts = np.concatenate([[0], np.cumsum(np.diff(id_ends, prepend=0)[codes])])
            n_tokens = np.diff(counts[np.concatenate([[0], ends])])
            id_digests, text_digests, codes, start = [], [], codes.tolist(), 0
            for end in ends.tolist():
                own = codes[start:end]
                start = end
                id_digests.append(hashlib.sha256(",".join([s for c in own if (s := shown[c])]).encode()).hexdigest())
                text = b"".join([decoded[c] for c in own]).decode("utf-8", "replace")
                text_digests.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_tokens, pa.int64()), pa.array(id_digests), pa.array(text_digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode the whole ``documents`` table with a byte-level vocabulary."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
