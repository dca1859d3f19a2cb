"""Token ids of whole texts, at a small part of the usual cost.

A tokenizer's pretokens never reach across the start of white space, nor from a letter into a
comma or full stop, so texts can be cut there and each distinct piece encoded once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from linemill.llm.textbytes import text_bytes

#: So many distinct pieces are remembered in a Python worker, about 170 bytes each.
REMEMBERED = 1_000_000
#: So many pieces are encoded as one text, with special tokens between them.
JOINED = 50

_KIND = np.zeros(256, np.uint8)
_KIND[[*range(9, 14), 32]] = 1
_KIND[[ord(c) for c in ".,"]] = 2
_KIND[[*range(65, 91), *range(97, 123)]] = 3
#: The last bytes of white space beyond ASCII, by number of bytes.
_WIDE_SPACE = ("\x85", "\xa0", " ", *map(chr, range(0x2000, 0x200B)), " ", " ", " ", " ", "　")
_WIDE_CODES = np.array([int.from_bytes(c.encode()[-2:], "big") for c in _WIDE_SPACE])


def piece_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where texts can be cut: at their starts, where ASCII white space follows anything else,
    and where a comma or full stop follows an ASCII letter."""
    kind = _KIND[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = ((kind[1:] == 1) & (kind[:-1] != 1)) | ((kind[1:] == 2) & (kind[:-1] == 3))
    # white space beyond ASCII belongs to the run of white space that it begins
    after = np.flatnonzero(cut[2:] & (data[1:-1] >= 128)) + 2
    last = data[after - 2].astype(np.int64) << 8 | data[after - 1]
    cut[after[np.isin(last, _WIDE_CODES)]] = False
    cut[starts[:-1][starts[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def _values(array: pa.LargeBinaryArray) -> list[bytes]:
    """Like ``to_pylist``, but several times as fast."""
    _, offsets, data = array.buffers()
    raw, ends = (data.to_pybytes() if data else b""), np.frombuffer(offsets, np.int64)[: len(array) + 1].tolist()
    return [raw[a:b] for a, b in zip(ends, ends[1:])]


class PieceEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, without added special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._mark = "<|endoftext|>"
        self._mark_id = self._tokenizer.token_to_id(self._mark)
        self._known: dict[bytes, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        texts = [p.decode() for p in pieces]
        alone = [i for i, t in enumerate(texts) if self._mark in t]
        for i in alone:
            ids = self._tokenizer.encode(texts[i], add_special_tokens=False).ids
            self._known[pieces[i]] = np.array(ids, "<u4").tobytes()
        if alone:
            own = set(alone)
            pieces = [p for i, p in enumerate(pieces) if i not in own]
            texts = [t for i, t in enumerate(texts) if i not in own]
        for first in range(0, len(texts), 200 * JOINED):
            groups = range(first, min(first + 200 * JOINED, len(texts)), JOINED)
            joined = [self._mark.join(texts[i : i + JOINED]) for i in groups]
            for i, found in zip(groups, self._tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
                ids = np.array(found.ids, "<u4")
                ends = [*(np.flatnonzero(ids == self._mark_id) * 4).tolist(), len(ids) * 4]
                raw, start = ids.tobytes(), 0
                for piece, end in zip(pieces[i : i + JOINED], ends, strict=True):
                    self._known[piece] = raw[start:end]
                    start = end + 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids start, with the end of the last."""
        data, starts = text_bytes(texts)
        cuts = piece_starts(data, starts)
        offsets = np.append(cuts, len(data))
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        places = pieces.indices.to_numpy()
        if len(self._known) > REMEMBERED:
            self._known.clear()
        distinct = _values(pieces.dictionary)
        found = list(map(self._known.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            found[i] = self._known[distinct[i]]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), "<u4")
        first = np.cumsum(sizes) - sizes
        own = sizes[places]
        ends = np.cumsum(own)
        total = int(ends[-1]) if len(ends) else 0
        ids = flat[np.repeat(first[places] - ends + own, own) + np.arange(total)]
        return ids, np.append(0, ends)[np.searchsorted(cuts, starts)]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each file in a Python worker, kept from task to task."""
    return PieceEncoder(path)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
