"""Token ids of texts, by a public tokenizer file.

The file's content travels to the workers in a broadcast (a few megabytes),
so no machine needs the file at the driver's path. Byte-level BPE never joins
characters across the gap before a space that follows a word, so such a text
is encoded word by word: ids of words already met come from a dictionary, and
new words go through ``tiktoken``, which gives the same ids from the same
vocabulary several times faster. Texts with white space before a space or with
a special token's string, and tokenizers of any other kind, are encoded whole
by ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import islice

from pyspark import Broadcast
from pyspark.sql import SparkSession

BYTE_BPE = "byte_bpe_50k.json"

# Words remembered per worker, and the longest one worth remembering: at most
# about 150 MB.
KNOWN_WORDS = 400_000
KNOWN_CHARS = 64

_GAP = re.compile(r"\s ")

# The split rule that byte-level BPE vocabularies of this kind are defined with.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(spark: SparkSession, file: str = BYTE_BPE, folder: str | None = None) -> Broadcast:
    """Broadcast the tokenizer ``file`` of ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _byte_ranks(model: dict) -> dict[bytes, int] | None:
    """Vocabulary as byte strings with their merge ranks; None if its ids do not follow the merges.

    The file writes every byte as a printable character: Latin-1's printable
    ones as themselves, the others from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    vocab = model["vocab"]
    if [vocab.get(a + b) for a, b in merges] != list(range(256, 256 + len(merges))):
        return None
    ranks = {bytes(map(byte.__getitem__, piece)): i for piece, i in vocab.items() if i < 256 + len(merges)}
    return ranks if len(ranks) == 256 + len(merges) else None


def byte_bpe(spec: dict):
    """A ``tiktoken`` encoding with the vocabulary of a byte-level tokenizer file; special tokens' names are plain text."""
    import tiktoken

    ranks = _byte_ranks(spec["model"])
    if ranks is None:
        raise ValueError("not a byte-level vocabulary whose ids follow its merges")
    return tiktoken.Encoding("bytes", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})


class _Words(dict):
    """Ids, as bytes, of a word with the space before it."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= KNOWN_CHARS:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        before = spec.get("pre_tokenizer") or {}
        self.special = [t["content"] for t in spec["added_tokens"]]
        byte_level = (
            before.get("type") == "ByteLevel"
            and not before.get("add_prefix_space")
            and before.get("use_regex", True)
            and not spec.get("normalizer")
        )
        ranks = _byte_ranks(spec["model"]) if byte_level else None
        self.by_word = ranks is not None
        if self.by_word:
            import tiktoken

            pieces = tiktoken.Encoding("bytes", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
            self.words = _Words(lambda word: array("I", pieces.encode_ordinary(word)).tobytes())

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of the whole text, four bytes each."""
        if not self.by_word or _GAP.search(text) or any(t in text for t in self.special):
            return self.whole(text)
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        parts = text.split(" ")
        head = self.whole(parts[0]) if parts[0] else b""
        return head + b"".join(map(self.words.__getitem__, islice(parts, 1, None)))


_encoders: dict[int, Encoder] = {}


def encoder(tokenizer: Broadcast) -> Encoder:
    """The worker's encoder for a broadcast tokenizer, kept between tasks."""
    key = hash(tokenizer.value)
    if key not in _encoders:
        _encoders[key] = Encoder(tokenizer.value)
    return _encoders[key]
