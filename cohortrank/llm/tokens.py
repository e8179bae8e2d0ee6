"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from cohortrank.llm.words import chunks

#: Words whose ids a task remembers.
KNOWN_WORDS = 1_000_000
#: New words that go to the tokenizer in one call.
LOT_WORDS = 300


def encoder(tokenizer_json: str) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function that yields the ids of each text of an Arrow column. A null text has no ids.

    Most words of a corpus repeat. If the tokenizer treats words apart, as it does when white
    space leaves no trace in the ids, each distinct word is encoded once and the texts are put
    together from their words' ids. Words are folded further if the tokenizer ignores case or
    keeps final marks apart. Otherwise texts are encoded whole.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def alike(text: str, *parts: str) -> bool:
        return encode(text) == sum(map(encode, parts), [])

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not alike("Ab \n c, é9", "Ab", "c,", "é9"):
        return lambda texts: (np.array(encode(t.as_py() or ""), np.uint32) for t in texts)
    lower = alike("ABCxyz Éa", "abcxyz", "Éa")
    marks = alike("ab, cd.Ef g.)", "ab", ",", "cd", ".Ef", "g", ".)")
    # Known words, sorted by fingerprint, with the place of their ids in one array.
    known, begin, size, flat = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def by_word(texts: pa.Array) -> Iterator[np.ndarray]:
        nonlocal known, begin, size, flat
        for c in chunks(texts, lower, marks):
            distinct, first, number = np.unique(c.hashes, return_index=True, return_inverse=True)
            if len(known) > KNOWN_WORDS:
                known, begin, size, flat = known[:0], begin[:0], size[:0], flat[:0]
            at = np.searchsorted(known, distinct)
            new = np.flatnonzero(np.searchsorted(known, distinct, "right") == at)
            data = c.data.tobytes()
            unseen = [data[a:b].decode(errors="replace") for a, b in zip(c.begin[first[new]].tolist(), c.end[first[new]].tolist())]
            ids, cuts = _word_ids(tokenizer, unseen)
            known = np.insert(known, at[new], distinct[new])
            begin = np.insert(begin, at[new], len(flat) + cuts[:-1])
            size = np.insert(size, at[new], np.diff(cuts))
            flat = np.concatenate([flat, ids])
            at = np.searchsorted(known, distinct)[number]
            each = size[at]
            stop = np.cumsum(each)
            ids = flat[np.arange(each.sum()) + np.repeat(begin[at] - stop + each, each)]
            edges = np.concatenate([[0], stop])[c.bounds]
            for a, b in zip(edges[:-1], edges[1:]):
                yield ids[a:b]

    return by_word


def _word_ids(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, and the edges between the words' ids. Calls with a few hundred words cost least."""
    ids, cuts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for i in range(0, len(words), LOT_WORDS):
        lot = words[i : i + LOT_WORDS]
        found = tokenizer.encode(" ".join(lot), add_special_tokens=False)
        place = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.offsets))
        cuts.append(cuts[-1][-1] + np.searchsorted(place, np.cumsum([len(w) + 1 for w in lot])))
        ids.append(np.array(found.ids, np.uint32))
    return np.concatenate(ids), np.concatenate(cuts)
