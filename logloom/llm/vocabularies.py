"""Reading vocabulary files on the driver, for use inside the executors' Python workers."""

from __future__ import annotations

import base64
import json
import os

#: How the rank files' vocabularies split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks from a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes in JSON.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    256 up, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {**{chr(byte): byte for byte in plain},
            **{chr(256 + place): byte for place, byte in enumerate(others)}}


def tiktoken_arguments(tokenizer_json: str) -> dict:
    """Arguments with which tiktoken's ``Encoding`` gives a byte-level JSON tokenizer's ids."""
    parsed, letters = json.loads(tokenizer_json), byte_letters()
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): rank
             for token, rank in parsed["model"]["vocab"].items() if token not in special}
    return {"name": "json", "pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks,
            "special_tokens": special}
