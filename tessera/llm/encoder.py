"""Encoding texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os

#: How a byte-level BPE vocabulary of this family splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str | None = None) -> str:
    """The ``tokenizer.json`` at ``path``, read once by the caller and sent to the tasks as text."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def merge_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token bytes and their ids.  The file writes each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    content = json.loads(vocabulary)
    special = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


class Encoder:
    """Texts to token ids.

    Where a text holds the string of a special token, that token stands for it, unless ``special`` is false.
    """

    def __init__(self, vocabulary: str, special: bool = True):
        import tiktoken

        if not special:
            vocabulary = json.dumps(json.loads(vocabulary) | {"added_tokens": []})
        tokens = {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens", [])}
        self.vocabulary = vocabulary
        self.model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merge_ranks(vocabulary), special_tokens=tokens)

    def ids(self, text: str):
        """A numpy array of unsigned 32-bit token ids."""
        try:
            return self.model.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return self._slowly(text)

    def _slowly(self, text: str):
        """The same ids from a library that splits any text.  The faster one gives up on several 100,000 white-space characters in a row."""
        import numpy as np
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_str(self.vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)
