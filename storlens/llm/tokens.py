"""Token ids of byte-level BPE vocabularies kept as rank files."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

#: How text is split before merges: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoder of a rank file, loaded once per Python process.

    Its special tokens, such as the end of a text, are the added tokens of the
    tokenizer file (``.json``) that lies beside the rank file.
    """
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as tokenizer:
        special = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
