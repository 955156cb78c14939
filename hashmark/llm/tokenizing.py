"""Tokenize text inside Spark tasks using a broadcast tokenizer file."""

import hashlib
import json
import os
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from hashmark.errors import SizeLimitError
from hashmark.llm.batches import to_binary_array, to_bytes_and_offsets

MAX_FILE_BYTES = 128 << 20
MAX_MEMO_BYTES = 48 << 20

_MEMO = pa.schema({"word": pa.binary(), "ids": pa.large_binary()})
_MARKS = b'!"#$%&()*,.:;?'
_PROBE = (
    "It's 12 3.5\nnaïve  words,\t \n(and) ΟΔΟΣ é 's café.com, a.'s.\r\n\n end "
    + "".join(f"a{mark}b{mark * 2} " for mark in _MARKS.decode())
)
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_CHARACTER_STEPS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase"}


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at unambiguous word boundaries and return the segments and per-text offsets.

    A boundary is a space or newline after a character that cannot be whitespace, or common
    punctuation after a Latin letter. Non-ASCII whitespace starts with UTF-8 byte C2, E1, E2 or E3.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_delimiter = np.zeros(256, bool)
    is_delimiter[list(b" \n" + _MARKS)] = True
    candidates = np.flatnonzero(is_delimiter.take(data[3:])) + 3
    prev1 = data[candidates - 1]
    prev2 = data[candidates - 2]
    prev3 = data[candidates - 3]
    lowercased = prev1 | 0x20
    is_accented = (prev2 == 0xC3) & (lowercased != 0xB7)
    after_letter = ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | is_accented
    after_non_whitespace = (
        ((prev1 > 32) & (prev1 < 127))
        | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
        | (prev3 == 0xE0)
        | ((prev3 >= 0xE4) & (prev3 <= 0xEE))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[np.where(data[candidates] <= 32, after_non_whitespace, after_letter)]
    ] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _encodes_words_independently(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether the tokenizer splits at our word boundaries and no added token spans one."""

    def split_words(text: str) -> list[str]:
        return (
            _split_at_word_boundaries(pa.array([f"   {text}"]))[0]
            .cast(pa.string())
            .to_pylist()
        )

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        t.rstrip or split_words(t.content)[1:] for t in added_tokens
    ):
        return False
    probe_words = split_words(_PROBE)
    return pre_tokenize("".join(probe_words)) == [
        token for word in probe_words for token in pre_tokenize(word)
    ]


def _collapses_spaces(config: dict) -> bool:
    """Return whether whitespace runs collapse to one space before any whitespace-sensitive step."""
    normalizer = config.get("normalizer") or {}
    steps = normalizer.get("normalizers", [normalizer])
    other_steps = (step for step in steps if step.get("type") not in _CHARACTER_STEPS)
    added_tokens = (token["content"] for token in config.get("added_tokens", []))
    return next(other_steps, None) == _COLLAPSE_SPACES and all(
        text.split() == [text] for text in added_tokens
    )


class Encoder:
    """Produces the same IDs as the tokenizer library, with no special tokens, padding or truncation.

    Most words in a corpus are repeats. If the tokenizer encodes words independently, each distinct
    word is tokenized once and the result is stored in a bounded cache.
    """

    def __init__(self, suffix: str, content: bytes) -> None:
        self._memo = _MEMO.empty_table()
        if suffix == ".json":
            # Disable tokenizer parallelism because Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizers.Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._library = lambda texts: (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            )
            self.by_words = _encodes_words_independently(tokenizer)
            max_token_id = max(tokenizer.get_vocab().values())
        else:
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._library = lambda texts: map(model.encode, texts)
            self.by_words = False
            max_token_id = model.vocab_size() - 1
        self.id_type = np.dtype("uint16" if max_token_id < 1 << 16 else "uint32")

    def _packed(self, texts: pa.Array) -> pa.Array:
        # Tokenizer output is many times larger than its input, so limit memory with small batches.
        strings = texts.cast(pa.large_string())
        batch_size = 1024 if self.by_words else 1
        packed = [
            array(self.id_type.char, ids).tobytes()
            for start in range(0, len(texts), batch_size)
            for ids in self._library(
                list(strings.slice(start, batch_size).to_numpy(False))
            )
        ]
        return pa.array(packed, pa.large_binary())

    def _remembered(self, words: pa.Array) -> pa.Array:
        cache_hits = self._memo.filter(pc.is_in(self._memo["word"], words))
        cache_misses = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = pa.table([cache_misses, self._packed(cache_misses)], schema=_MEMO)
        # When the cache is full, evict all but this batch's words, which cover most frequent words.
        retained = cache_hits if self._memo.nbytes > MAX_MEMO_BYTES else self._memo
        self._memo, batch_entries = (
            pa.concat_tables([table, new_entries]) for table in (retained, cache_hits)
        )
        return (
            batch_entries["ids"]
            .take(pc.index_in(words, batch_entries["word"]))
            .combine_chunks()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offsets into them."""
        if self.by_words:
            (segments, segment_offsets), encode = (
                _split_at_word_boundaries(texts),
                self._remembered,
            )
        else:
            segments = texts.cast(pa.large_binary())
            segment_offsets = np.arange(len(texts) + 1)
            encode = self._packed
        distinct = segments.dictionary_encode()
        data, offsets = to_bytes_and_offsets(
            encode(distinct.dictionary).take(distinct.indices)
        )
        return (
            data.view(self.id_type),
            offsets[segment_offsets] // self.id_type.itemsize,
        )


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer file read on the driver and broadcast, so executors need no local copy.

    Attributes:
        version: a hash of the file contents and the tokenizer library version.
        collapses_spaces: whether any whitespace run yields the same token IDs as a single space.
    """

    version: str
    collapses_spaces: bool
    file: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Read a `tokenizers` .json file or a SentencePiece .model file."""
        source = Path(path)
        library = {".json": tokenizers, ".model": sentencepiece}.get(source.suffix)
        if library is None:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file.")
        if source.stat().st_size > MAX_FILE_BYTES:
            raise SizeLimitError(f"{path} has more than {MAX_FILE_BYTES} bytes.")
        content = source.read_bytes()
        return cls(
            hashlib.sha256(library.__version__.encode() + content).hexdigest(),
            library is tokenizers and _collapses_spaces(json.loads(content)),
            spark.sparkContext.broadcast({"suffix": source.suffix, "content": content}),
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder, stored on the broadcast to reuse its cache across tasks."""
        state = self.file.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["suffix"], state["content"])
        return state["encoder"]
