"""Token ids of whole texts by way of their distinct pieces.

A space before a visible character always starts a new pre-token, so a text
can be cut there, at the last space of a run, and each piece encoded on its own.  Texts repeat their
pieces: the tokenizer runs once for each distinct piece that a worker meets,
and the ids of a text are gathered from those of its pieces.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.texts import KEPT_CACHES

# Marks the piece that starts a text: it has no space before it.
_HEAD = "\U0010ffff"
# Stands for a space at which a text is cut, where others are no cut.
_CUT = "\U0010fffe"
_BLANKS = ("\\x{1c}-\\x{1f}\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
           "\\x{202f}\\x{205f}\\x{3000}")
# A space that is no cut: it stands before another blank or at the end.
_NO_CUT = f" [{_BLANKS}]| $"
LIMIT = 300_000


def _as_text(piece: str) -> str:
    return piece[1:] if piece[:1] == _HEAD else " " + piece


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of the tokenizer file ``name`` in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts with a tokenizers file, remembering the ids of distinct pieces.

    A text that holds one of the tokenizer's special strings is encoded as it stands.  The memory starts anew beyond
    ``LIMIT`` pieces; that changes no ids.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._odd = "|".join([_HEAD, _CUT, *special])
        self._reset()

    def _reset(self) -> None:
        self._row: dict[str, int] = {}
        self._start = np.zeros(1, np.int64)  # where the ids of each piece start in the pool; one more at the end
        self._pool = np.zeros(0, np.uint32)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, encoded as it stands."""
        return [np.array(e.ids, np.uint32)
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def odd(self, texts: pa.Array) -> np.ndarray:
        """Which texts can't be cut at all."""
        return pc.match_substring_regex(texts, self._odd).to_numpy(zero_copy_only=False)

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Rows of ``pieces``, after encoding those that are new."""
        if len(self._row) > LIMIT:
            self._reset()
        fresh = [p for p in pieces if p not in self._row]
        if fresh:
            made = [e.ids for e in self._tokenizer.encode_batch_fast(
                [_as_text(p) for p in fresh], add_special_tokens=False)]
            self._row.update(zip(fresh, range(len(self._row), len(self._row) + len(fresh))))
            self._start = np.concatenate([self._start, self._start[-1] + np.cumsum([len(m) for m in made])])
            self._pool = np.concatenate([self._pool, np.fromiter(chain.from_iterable(made), np.uint32)])
        return np.fromiter(map(self._row.__getitem__, pieces), np.int64, len(pieces))

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """The pieces of each text.  The first starts with a mark, the others lack the space before them.

        A text that holds a special string is one piece; a null text is an empty one.
        """
        texts = pc.fill_null(texts, "")
        marked = pc.binary_join_element_wise(_HEAD, texts, "")
        odd, runs = pa.array(self.odd(texts)), pc.match_substring_regex(texts, _NO_CUT)
        if not pc.any(pc.or_(odd, runs)).as_py():
            return pc.split_pattern(marked, " ")
        plain = pc.replace_substring(marked, " ", _CUT)
        if pc.any(runs).as_py():
            some = pc.replace_substring_regex(marked.filter(runs), f" ([^{_BLANKS}])", _CUT + r"\1")
            plain = pc.replace_with_mask(plain, runs, some)
        cut = pc.split_pattern(pc.if_else(odd, _HEAD, plain), _CUT)
        values, mask = cut.flatten(), np.zeros(len(cut.flatten()), bool)
        mask[cut.offsets.to_numpy()[:-1][odd.to_numpy(zero_copy_only=False)] - cut.offsets[0].as_py()] = True
        values = pc.replace_with_mask(values, pa.array(mask), marked.filter(odd))
        return pa.ListArray.from_arrays(pc.subtract(cut.offsets, cut.offsets[0]), values)

    def count(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each piece."""
        return [len(e.ids) for e in self._tokenizer.encode_batch_fast(
            [_as_text(p) for p in pieces], add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; a null text has none."""
        cut = self.cut(texts)
        coded = cut.flatten().dictionary_encode()
        row = self._learn(coded.dictionary.to_pylist())
        code = coded.indices.to_numpy()
        first, size = self._start[row].astype(np.int32), np.diff(self._start)[row].astype(np.int32)
        size = size[code]
        ends = np.concatenate([[0], np.cumsum(size)])
        shift = first[code] - ends[:-1].astype(np.int32)
        ids = self._pool[np.arange(ends[-1], dtype=np.int32) + np.repeat(shift, size)]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())]).astype(np.int64)]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for ``path``; it lasts until the worker gets other work."""
    return PieceEncoder(path)


KEPT_CACHES.append(encoder)
