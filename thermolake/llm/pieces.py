"""SentencePiece encoding as a max-plus scan over chunks, and decoding.

The best segmentation of a text into vocabulary pieces is a longest path. A text is cut
into chunks; how a path may enter a chunk (by how many bytes the last piece of the chunk
before hangs over) and leave it forms a matrix of best scores, matrices combine by max-plus
products, and once the states at the borders are known each chunk is traced back alone. No
piece holds a space after another character, so a cut before a space has a single state and
its matrix is a number; only long runs without spaces need whole matrices. Equal chunks of
a block are solved once.

Piece scores: a vocabulary made by merging has ranks instead of probabilities; they are read
as Zipf probabilities, so long frequent pieces win. Bytes that no piece covers become byte
pieces, so decoding gives back every text exactly. Null texts give null, empty texts no
pieces. Rows are encoded one by one, so repeated rows and ids, other columns and empty
tables need no care.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StructField, StructType

from thermolake.llm.flat_text import BYTE_VALUES, ordinals, prefix_hashes, rows, span_hashes, text_blocks

CHUNK_BYTES = 48
# How much of a run without spaces has its matrices in memory at once (over 3 KB for each byte).
STRETCH_BYTES = 1 << 14
BYTE_SCORE = -25.0
_LOWEST = -1e30
_SPACE = 32


@dataclass
class Vocabulary:
    """Pieces as bytes (spaces for their marks), and a double-array trie over them."""

    data: np.ndarray  # bytes of all pieces, by id
    offsets: np.ndarray
    base: np.ndarray  # trie: child of node n by byte b is base[n] + b, if its parent is n
    parent: np.ndarray
    piece: np.ndarray  # id of the piece that ends at a node, or -1
    score: np.ndarray
    byte_piece: np.ndarray  # id of each single byte's own piece
    longest: int


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; done once, where the query is planned."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, normal, bytes_ = [], {}, np.zeros(256, np.int32)
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(text[3:5], 16)]))
            bytes_[pieces[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            pieces.append(text.replace("▁", " ").encode())
            if " " not in text.replace("▁", " ").lstrip(" "):
                normal[pieces[-1]] = i
    rank = {i: -model.get_score(i) for i in normal.values()}
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
    base, parent, piece = _trie(normal)
    score = np.array([-np.log(2.0 + rank[i]) if i >= 0 else 0 for i in piece.tolist()])
    return Vocabulary(np.frombuffer(b"".join(pieces), np.uint8), offsets, base, parent, piece, score, bytes_, max(map(len, normal)))


def _trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place every node so that all its children find free slots."""
    children: dict[bytes, list[int]] = {}
    for p in {p[:n] for p in pieces for n in range(1, len(p) + 1)}:
        children.setdefault(p[:-1], []).append(p[-1])
    size = 4 * sum(map(len, children.values())) + 1024
    base, parent, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free, slots, used = 257, {b"": 0}, bytearray(size)
    used[0] = 1
    for node in sorted(children, key=lambda p: (len(p), p)):
        own = sorted(children[node])
        while used[free]:
            free += 1
        at = free - own[0]
        while any(used[at + b] for b in own):
            at += 1
        base[slots[node]] = at
        for b in own:
            used[at + b] = 1
            parent[at + b] = slots[node]
            slots[node + bytes([b])] = at + b
            piece[at + b] = pieces.get(node + bytes([b]), -1)
    end = max(slots.values()) + 257
    return base[:end], parent[:end], piece[:end]


def _relax(v: Vocabulary, data: np.ndarray, offsets: np.ndarray, span: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best score, last piece and its length at every border of lanes of bytes.

    Paths of a lane begin at border `entry`; pieces start before border `span` and stay in
    the lane. Lane k's borders begin at offsets[k] + k.
    """
    width = np.diff(offsets)
    lane = np.repeat(np.arange(len(span), dtype=np.int32), width)
    place = np.arange(len(data), dtype=np.int32) - np.repeat(offsets[:-1], width).astype(np.int32)
    column = np.int16 if width.max(initial=0) < 1 << 14 else np.int32  # short keys sort faster
    at = np.flatnonzero(place < span[lane]).astype(np.int32)
    left = (width.astype(np.int32)[lane] - place)[at]
    # A byte piece is of use only where its byte is no piece by itself.
    alone = v.base[0] + np.arange(256)
    bare = at[((v.piece[alone] < 0) | (v.parent[alone] != 0))[data[at]]]
    found = [(bare, np.ones(len(bare), np.int32), v.byte_piece[data[bare]], np.full(len(bare), BYTE_SCORE))]
    node = np.zeros(len(at), np.int32)
    for n in range(1, v.longest + 1):
        child = v.base[node] + data[at + (n - 1)]
        ok = np.flatnonzero(v.parent[child] == node)
        at, node, left = at[ok], child[ok], left[ok]
        ends = np.flatnonzero(v.piece[node] >= 0)
        found.append((at[ends], np.full(len(ends), n, np.int32), v.piece[node[ends]], v.score[node[ends]]))
        more = np.flatnonzero(left > n)
        at, node, left = at[more], node[more], left[more]
        if not len(at):
            break
    start, length, piece, score = (np.concatenate(x) for x in zip(*found))
    # One column of starts after another, in all lanes together; pieces of one start end at
    # different borders, and where a byte piece is used no other piece has one byte.
    key = place[start].astype(column)
    order = np.argsort(key, kind="stable")
    key, start, length, piece, score = key[order], start[order], length[order], piece[order], score[order]
    first = start + lane[start]
    cuts = np.flatnonzero(np.diff(key, prepend=column(-1)))
    best = np.full(len(data) + len(span), _LOWEST)
    last, size = np.zeros(len(best), np.int32), np.zeros(len(best), np.int32)
    best[offsets[:-1] + np.arange(len(span)) + entry] = 0
    for a, b in zip(cuts, np.append(cuts[1:], len(start))):
        reach, end = best[first[a:b]] + score[a:b], first[a:b] + length[a:b]
        up = (reach > best[end]) & (reach > _LOWEST / 2)
        end = end[up]
        best[end], last[end], size[end] = reach[up], piece[a:b][up], length[a:b][up]
    return best, last, size


def _trace(last: np.ndarray, size: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of the best path of every lane from border `begin` to `end`, and how many each has."""
    lanes, pieces, live, at = [], [], np.arange(len(begin)), end.copy()
    while len(live := live[at[live] > begin[live]]):
        lanes.append(live)
        pieces.append(last[at[live]])
        at[live] -= size[at[live]]
    if not lanes:
        return np.zeros(0, np.int32), np.zeros(len(begin), np.int64)
    lanes, pieces = np.concatenate(lanes[::-1]), np.concatenate(pieces[::-1])
    return pieces[np.argsort(lanes, kind="stable")], np.bincount(lanes, minlength=len(begin))


def _gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of consecutive spans."""
    return np.repeat(starts, counts) + ordinals(counts)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of stacks of matrices."""
    return np.maximum((a[:, :, :, None] + b[:, None, :, :]).max(2), _LOWEST)


def _transfer(v: Vocabulary, run: np.ndarray, span: int, chunk: int) -> tuple[np.ndarray, np.ndarray]:
    """Transfer matrices of the chunks of the first `span` bytes of a run, and their sizes.

    Entry (i, j) of a matrix is the best score of a path that enters its chunk i bytes
    after its start and leaves it j bytes after its end.
    """
    m = v.longest
    starts = np.arange(0, span, chunk)
    size = np.minimum(chunk, span - starts)
    reach = np.minimum(size + m - 1, len(run) - starts)
    # Every chunk once for each state in which it may be entered.
    lane_size = np.repeat(reach, m)
    offsets = np.concatenate([[0], np.cumsum(lane_size)])
    entry = np.minimum(np.tile(np.arange(m), len(starts)), lane_size)
    best = _relax(v, run[_gather(np.repeat(starts, m), lane_size)], offsets, np.repeat(size, m), entry)[0]
    head = (offsets[:-1] + np.arange(len(entry))).reshape(-1, m)
    out = size[:, None, None] + np.arange(m)
    matrix = np.where(out <= reach[:, None, None], best[np.minimum(head[:, :, None] + out, len(best) - 1)], _LOWEST)
    matrix[np.arange(m)[None, :, None] + 0 * matrix > reach[:, None, None]] = _LOWEST
    return matrix, size


def _states(matrix: np.ndarray, enter: np.ndarray, leave: int) -> np.ndarray:
    """In which state the best path leaves each chunk, given scores of entering the first and the state after the last."""
    scores = [enter]
    for one in matrix[:-1]:
        scores.append((scores[-1][:, None] + one).max(0))
    out = np.full(len(matrix), leave)
    for k in range(len(matrix) - 1, 0, -1):
        out[k - 1] = np.argmax(scores[k] + matrix[k, :, out[k]])
    return out


def _product(matrix: np.ndarray) -> np.ndarray:
    """Max-plus product of all matrices of a stack, in pairs of neighbours."""
    while len(matrix) > 1:
        even = len(matrix) // 2 * 2
        matrix = np.concatenate([combine(matrix[:even:2], matrix[1:even:2]), matrix[even:]])
    return matrix[0]


def _long_run(v: Vocabulary, run: np.ndarray, chunk: int, stretch: int = STRETCH_BYTES) -> np.ndarray:
    """Pieces of one run without usable spaces, by transfer matrices between its chunks.

    Whole matrices are held for one stretch of the run at a time. The first pass keeps
    one product for each stretch, which settles the states at the borders of stretches;
    the second finds the states inside each stretch and traces its chunks back.
    """
    m = v.longest
    chunk = max(chunk, m)
    stretch = max(stretch // chunk, 1) * chunk
    begins = range(0, len(run), stretch)
    parts = [(run[a : a + stretch + m], min(stretch, len(run) - a)) for a in begins]
    outside = np.full(m, _LOWEST)
    outside[0] = 0
    first = _transfer(v, *parts[0], chunk) if len(parts) == 1 else None
    leave = [0] if first else _states(np.stack([_product(_transfer(v, *p, chunk)[0]) for p in parts]), outside, 0)
    found, state = [], 0
    for (text, span), after in zip(parts, leave):
        matrix, size = first or _transfer(v, text, span, chunk)
        enter = np.full(m, _LOWEST)
        enter[state] = 0
        ends = _states(matrix, enter, after)
        begin = np.append(state, ends[:-1])
        # Each chunk's own path, from where it is entered to where it is left.
        lanes = np.concatenate([[0], np.cumsum(size + ends)])
        _, last, length = _relax(v, text[_gather(np.cumsum(size) - size, size + ends)], lanes, size, begin)
        head = lanes[:-1] + np.arange(len(size))
        found.append(_trace(last, length, head + begin, head + size + ends)[0])
        state = after
    return np.concatenate(found)


def encode_block(v: Vocabulary, data: np.ndarray, offsets: np.ndarray, chunk: int = CHUNK_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts of a block in a row, and where each text's begin."""
    filled = np.flatnonzero(np.diff(offsets) > 0)
    # Texts are encoded as if a space stood before them.
    data = np.insert(data, offsets[filled], _SPACE)
    offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    cut = data == _SPACE
    cut[1:] &= data[:-1] != _SPACE
    cut[offsets[filled]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))
    _, first, same = np.unique(span_hashes(prefix_hashes(data, BYTE_VALUES), starts, ends), return_index=True, return_inverse=True)
    n = (ends - starts)[first]
    short = n <= chunk
    lanes = np.concatenate([[0], np.cumsum(n[short])])
    best, last, size = _relax(v, data[_gather(starts[first][short], n[short])], lanes, n[short], np.zeros(int(short.sum()), np.int64))
    begin = lanes[:-1] + np.arange(len(lanes) - 1)
    ids, own = _trace(last, size, begin, begin + n[short])
    long = [_long_run(v, data[starts[k] : ends[k]], chunk) for k in first[~short]]
    counts = np.zeros(len(first), np.int64)
    counts[short], counts[~short] = own, [len(x) for x in long]
    at = np.zeros(len(first), np.int64)
    order = np.concatenate([np.flatnonzero(short), np.flatnonzero(~short)])
    at[order] = np.cumsum(counts[order]) - counts[order]
    ids = np.concatenate([ids, *long]).astype(np.int32)
    total = np.concatenate([[0], np.cumsum(counts[same])])
    return ids[_gather(at[same], counts[same])], total[np.searchsorted(starts, offsets)]


def decode_block(v: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a block in a row, and where each begins."""
    size = np.diff(v.offsets)[ids]
    data = v.data[_gather(v.offsets[ids], size)]
    ends = np.concatenate([[0], np.cumsum(size)])[offsets]
    filled = np.flatnonzero(np.diff(ends) > 0)
    return np.delete(data, ends[filled]), ends - np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per document: doc_id, its piece `ids`, their number, and whether decoding them gives back the text."""
    schema = StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType())), StructField("n_pieces", LongType()), StructField("exact", BooleanType())])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches, max_bytes=1 << 20):
            ids, at = encode_block(vocabulary, data, offsets)
            back, ends = decode_block(vocabulary, ids, at)
            if len(back) == len(data) and (ends == offsets).all():
                wrong = np.concatenate([[0], np.cumsum(back != data)])
                exact = wrong[offsets[1:]] == wrong[offsets[:-1]]
            else:
                exact = np.array([np.array_equal(back[a:b], data[c:d]) for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])], bool)
            null = pc.is_null(block.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids), mask=null)
            yield rows(arrow, block.column("doc_id"), lists, np.diff(at), exact)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give null."""
    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string"

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            n = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            data, ends = decode_block(vocabulary, lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(n)]))
            raw = data.tobytes()
            texts = [raw[a:b].decode() if ok else None for a, b, ok in zip(ends, ends[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)
