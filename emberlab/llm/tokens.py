"""Task-local batch tokenization using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from emberlab.functions.batches import batch_slices
from emberlab.llm.ragged import RaggedArray

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1_000_000
_ENCODE_BATCH_SIZE = 4096
# These texts encode differently word by word if the tokenizer preserves whitespace or lets tokens span it.
_PROBE_TEXTS = (
    "of the",
    " It's  a\ttest,\nisn't it ?\r\n",
    "1 2 , . New York",
    "e ́ ΟΔΟΣ Α\x0b日本\x0c語",
)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Build an encoder from the contents of a tokenizer file. Workers reuse it and its word cache across tasks."""
    return Encoder(Tokenizer.from_str(definition))


class Encoder:
    """Batch encoder that matches `tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If the tokenizer splits on whitespace and discards it, texts can be encoded word by word. Each distinct word
    is then encoded once and cached, which is several times faster than encoding the full text.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer, self._known = tokenizer, {}
        self.by_word = all(
            np.array_equal(
                self._encode([text]).values, self._encode(text.split()).values
            )
            for text in _PROBE_TEXTS
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if not self.by_word:
            return self._encode(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(words.indices.to_numpy())
        return RaggedArray(ids.values, ids.offsets[word_lists.offsets.to_numpy()])

    def _look_up(self, words: list[str]) -> RaggedArray:
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        encoded = (
            self._encode([words[i] for i in cache_misses])
            .as_binaries()
            .to_numpy(zero_copy_only=False)
        )
        for i, ids in zip(cache_misses, encoded, strict=True):
            packed_ids[i] = ids
        # Frequent words appear early, so no eviction is needed once the cache is full.
        self._known.update(
            (words[i], packed_ids[i])
            for i in islice(cache_misses, _WORD_CACHE_SIZE - len(self._known))
        )
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
        return RaggedArray.of_lengths(
            np.frombuffer(b"".join(packed_ids), TOKEN_ID_DTYPE),
            sizes // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode(self, texts: list[str]) -> RaggedArray:
        values = [np.zeros(0, TOKEN_ID_DTYPE)]
        lengths = []
        for batch_slice in batch_slices(len(texts), _ENCODE_BATCH_SIZE):
            ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    texts[batch_slice], add_special_tokens=False
                )
            ]
            values.append(np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE))
            lengths += map(len, ids)
        return RaggedArray.of_lengths(
            np.concatenate(values), np.array(lengths, np.int64)
        )
