"""Fast byte-level BPE encoding from a tokenizer's JSON file."""

from __future__ import annotations

import json
import os
import re

#: How byte-level tokenizers split texts before they merge bytes.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The fast encoder can't split longer runs of white space.
LONGEST_SPACE = 100_000


class ByteTokens:
    """Gives the ids of the tokenizers library, several times faster and without remembering words.

    Special tokens in a text get their own ids, or with ``special=False`` are
    text like any other.  Raises ValueError for tokenizers that are not plain
    byte-level BPE.
    """

    def __init__(self, tokenizer_json: str, special: bool = True):
        import tiktoken

        plan = json.loads(tokenizer_json)
        splitter = plan.get("pre_tokenizer") or {}
        if (splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)
                or plan.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in plan["added_tokens"])):
            raise ValueError("not a plain byte-level tokenizer")
        # Bytes that are not printable Latin-1 characters are written as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
        added = {t["content"]: t["id"] for t in plan["added_tokens"]}
        vocabulary = plan["model"]["vocab"]
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in added}
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in plan["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids do not follow the order of merges")
        self.bytes_of = [b""] * (max(*vocabulary.values(), *added.values()) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self.special = special
        self.fast = tiktoken.Encoding("plain", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens=added)
        self.tokenizer_json = tokenizer_json

    def encode(self, text: str) -> list[int]:
        if len(text) > LONGEST_SPACE and re.search(rf"\s{{{LONGEST_SPACE}}}", text):
            return self._encode_slowly(text)
        return self.fast.encode(text, allowed_special="all") if self.special else self.fast.encode_ordinary(text)

    def _encode_slowly(self, text: str) -> list[int]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.tokenizer_json)
        library.encode_special_tokens = not self.special
        return library.encode(text, add_special_tokens=False).ids
